"""Text helpers: personal-data scrubbing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail addresses and 16-digit card numbers (groups of four, optionally separated
# by one space or hyphen), both between word boundaries; (?U) makes \w, \d and \b Unicode-aware.
EMAIL_PATTERN = r"(?U)\b[\w.+-]+@[\w-]+\.[a-z]{2,}\b"
CARD_PATTERN = r"(?U)\b\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}\b"
REDACTED = "[redacted]"


def scrub_pii(text: Column) -> Column:
    """Replace e-mail and card-number matches with '[redacted]'; null becomes ''."""
    t = F.coalesce(text, F.lit(""))
    return F.regexp_replace(F.regexp_replace(t, EMAIL_PATTERN, REDACTED), CARD_PATTERN, REDACTED)
