"""Normalization and matching of ERP strings.

Trimming removes spaces only; tabs and newlines are part of the value. A string is blank if it is null or
empty after trimming.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, trim, upper, when

# The ERP's placeholder for an unknown value.
UNKNOWN_PLACEHOLDER = "-"


def blank_to_null(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def unknown_to_null(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank or `UNKNOWN_PLACEHOLDER`."""
    trimmed = trim(text)
    return when(~trimmed.isin("", UNKNOWN_PLACEHOLDER), trimmed)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return blank_to_null(text).isNull()


def remove_dots(code: Column | str) -> Column:
    """Trim the code and remove its dots, so that '8703.80.00' and '87038000' compare equal."""
    return replace(trim(code), lit("."))


def match_key(text: Column | str) -> Column:
    """Normalize text for comparison by trimming and uppercasing it. Matching remains accent-sensitive."""
    return upper(trim(text))


def nullable_match_key(text: Column | str) -> Column:
    """Like `match_key`, but return null for blank text, so that blanks never match in joins and group together."""
    return upper(blank_to_null(text))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches the pattern. Return false for null."""
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def is_digits(text: Column | str, length: int, up_to: int | None = None) -> Column:
    """Check whether the trimmed text is exactly `length` ASCII digits, or `length` to `up_to` digits if given."""
    return matches_fully(trim(text), f"[0-9]{{{length},{up_to or length}}}")


def is_all_zeros(text: Column | str) -> Column:
    """Check whether the trimmed text is all zeros, the ERP's placeholder for a missing identifier."""
    return matches_fully(trim(text), "0+")
