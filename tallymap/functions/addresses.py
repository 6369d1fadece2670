"""Address normalization for publishing, geocoding lookups and matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs for address cleaning, applied in order.
CLEANUP_RULES = ((r",\s*,", ", "), (r"\s+", " "))


def append_suffix(address: Column | str, suffix: Column | str) -> Column:
    """Append the municipality suffix to a street address, treating a null suffix as empty."""
    return F.concat(address, F.coalesce(suffix, F.lit("")))


def format_published_address(address: Column | str, suffix: Column | str) -> Column:
    """Format an address for a published place list. Each cleanup rule replaces only its first match."""
    text = append_suffix(address, suffix)
    for pattern, replacement in CLEANUP_RULES:
        text = F.regexp_replace(text, rf"(?sU)\A(.*?){pattern}", f"$1{replacement}")
    # Use a regex because ``trim`` only strips plain spaces and other whitespace may remain.
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def lookup_text(address: Column | str) -> Column:
    """Normalize an address for lookup: replace all rule matches, strip outer commas and treat null as empty."""
    text = F.coalesce(address, F.lit(""))
    for pattern, replacement in CLEANUP_RULES:
        text = F.regexp_replace(text, f"(?U){pattern}", replacement)
    return F.btrim(F.trim(text), F.lit(",")).alias("lookup_text")


def folded(text: Column | str) -> Column:
    """Uppercase the text and strip non-alphanumeric characters, preserving accents; return null if empty."""
    return F.nullif(F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))
