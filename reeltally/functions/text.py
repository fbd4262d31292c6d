"""String helpers for normalizing keys, splitting lists and formatting labels."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The metadata service's placeholder for missing values.
NOT_AVAILABLE = "N/A"

# Legal suffixes that sources include inconsistently in company names.
_LEGAL_SUFFIX_PATTERN = (
    "co|company|corp|corporation|gmbh|inc|incorporated|limited|llc|ltd|plc"
)

# Normalized placeholders that sources use for an unknown company.
_PLACEHOLDER_KEYS = ("", "na", "none", "null", "unknown")

# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(chr(code) for code in range(0xC0, 0x250) if chr(code).islower())
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def title_key(title: Column | str) -> Column:
    """Build the revenue-to-metadata join key by trimming spaces (not tabs) and uppercasing."""
    return F.upper(F.trim(title))


def company_key(name: Column | str) -> Column:
    """Normalize a company name into a key, returning null for placeholders.

    The name is lowercased and stripped of accents, whitespace, punctuation and legal suffixes.
    """
    normalized = F.translate(F.lower(name), _ACCENTED + ".", _UNACCENTED)
    words = F.trim(
        F.regexp_replace(
            F.regexp_replace(normalized, "&", " and "), r"[^\p{L}\p{N}]+", " "
        )
    )
    key = F.regexp_replace(words, f"( ({_LEGAL_SUFFIX_PATTERN}))+$| ", "")
    return F.when(~key.isin(*_PLACEHOLDER_KEYS), key)


def listed_names(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed entries, dropping blanks and "N/A"."""
    entries = F.split(F.trim(F.coalesce(text, F.lit(""))), " *, *")
    return F.array_except(entries, F.lit(["", NOT_AVAILABLE]))


def dollar_label(amount: Column | str) -> Column:
    """Format an amount as whole dollars, such as ``$1,234,567`` or ``$-1,250``."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))
