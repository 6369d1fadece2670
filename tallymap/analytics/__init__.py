"""Map layers and reports derived from the tally lines."""
