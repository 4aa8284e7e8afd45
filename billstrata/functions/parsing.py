"""Strict parsers that convert strings to typed values. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType

from billstrata.functions.text import is_digits, matches_fully


def parse_year(text: Column | str) -> Column:
    """Parse a year of exactly four ASCII digits. '0024' is valid and parses as 24."""
    return when(is_digits(text, 4), trim(text).try_cast("smallint"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in DD.MM.YYYY format, with year 0001 or later."""
    trimmed = trim(text)
    iso_date = concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(4, 2), trimmed.substr(1, 2)
    )
    return when(
        matches_fully(trimmed, r"[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}"),
        iso_date.try_cast("date"),
    )


def parse_number(text: Column | str, data_type: DataType) -> Column:
    """Parse a number with an optional minus sign and decimal comma. It must fit `data_type` without precision loss."""
    trimmed = trim(text)
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    pattern = f"-?[0-9]+(?:,[0-9]{{1,{scale}}})?" if scale else "-?[0-9]+"
    normalized = replace(trimmed, lit(","), lit("."))
    return when(
        matches_fully(trimmed, pattern), normalized.try_cast(data_type.simpleString())
    )


def parse_value(text: Column | str, data_type: DataType) -> Column:
    """Parse a date or a number, depending on `data_type`."""
    return (
        parse_date(text)
        if isinstance(data_type, DateType)
        else parse_number(text, data_type)
    )
