"""String rules for display names, channels and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: the white space removed from the
# ends of a display name (tabs, no-break spaces and the Unicode space separators;
# the zero-width space is not white space).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# The four sales channels, in their canonical spelling.
CANONICAL_CHANNELS = ("Online", "Retail", "Wholesale", "Marketplace")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    All other letters are lower-cased, so ``e-books`` becomes ``E-Books``. The text is
    cut after every non-letter and each piece is capitalised on its own, which keeps
    the work inside built-in expressions.
    """
    pieces = F.split(c, r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def display_name(c: Column) -> Column:
    """A stored name as shown on reports: stripped, then title-cased."""
    return title_case(strip_space(c))


def canonical_channel(c: Column) -> Column:
    """Case-insensitive match to a known channel, without trimming; else ``Other``."""
    lowered = F.lower(c)
    known = [name.lower() for name in CANONICAL_CHANNELS]
    return F.when(lowered.isin(known), F.initcap(lowered)).otherwise(F.lit("Other"))
