"""Data quality checks for tallies, deliveries, the candidate registry and the polling place register."""
