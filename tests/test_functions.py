"""Test edge cases of the cleaning, parsing and date expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import ByteType, DecimalType

from billstrata.functions.dates import (
    truncate_to_month,
    months_since,
    truncate_to_quarter,
    seconds_between,
    timestamp_literal,
)
from billstrata.functions.parsing import parse_date, parse_number, parse_year
from billstrata.functions.rows import fingerprint
from billstrata.functions.text import (
    blank_to_null,
    nullable_match_key,
    is_digits,
    remove_dots,
    unknown_to_null,
)
from billstrata.rules.identifiers import chassis_origin

CASES = {
    "only spaces are trimmed": (
        blank_to_null,
        {" a ": "a", "\ta\n": "\ta\n", "\xa0": "\xa0", "  ": None, None: None},
    ),
    "a dash means unknown": (unknown_to_null, {" - ": None, "--": "--", "": None}),
    "case is folded but accents stay": (
        nullable_match_key,
        {" pátio ": "PÁTIO", " ": None},
    ),
    "dots are dropped after trimming": (
        remove_dots,
        {" 87.03 ": "8703", ". 1": " 1", "..": ""},
    ),
    "digits are ASCII and fill the text": (
        lambda column: is_digits(column, 3),
        {
            " 123 ": True,
            "123\n": False,
            "\t123": False,
            "12": False,
            "1234": False,
            "١٢٣": False,
            None: False,
        },
    ),
    "years have four digits": (
        parse_year,
        {" 2024 ": 2024, "0024": 24, "24": None, "+024": None, "２０２４": None},
    ),
    "dates are real": (
        parse_date,
        {
            " 29.02.2024 ": date(2024, 2, 29),
            "01.01.0001": date(1, 1, 1),
            "10.10.1582": date(1582, 10, 10),
            "29.02.2025": None,
            "01.01.0000": None,
            "1.1.2024": None,
            "2024-01-05": None,
        },
    ),
    "decimals lose no digit": (
        lambda column: parse_number(column, DecimalType(6, 3)),
        {"-1,5": Decimal("-1.5"), "0" * 50 + "999,999": Decimal("999.999")}
        | dict.fromkeys(["1000", "1,2345", "1.5", "1,", ",5", "+1", "1,9E+01"]),
    ),
    "integers stay in range": (
        lambda column: parse_number(column, ByteType()),
        {"127": 127, "-128": -128, "007": 7, "128": None, "1,0": None, "-": None},
    ),
    "origin follows the first character": (
        lambda _: chassis_origin(),
        {
            " L1": "Importado",
            "z1": "Importado",
            "91": "Nacional",
            "-1": None,
            "É1": None,
            "_": None,
            "": None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_text_expression(spark, case):
    build_expr, expected = CASES[case]
    column_name = "chassis_serial_number"
    input_df = spark.range(1).select(explode(lit(list(expected))).alias(column_name))
    assert (
        dict(input_df.select(column_name, build_expr(column_name)).collect())
        == expected
    )


def test_date_functions_ignore_session_time_zone(spark):
    # Daylight saving time skips 02:00-03:00 on this date in the session time zone.
    start = timestamp_literal(datetime(2025, 3, 9, 2, 30))
    end = timestamp_literal(datetime(2025, 3, 9, 3, 30, 1, 999))
    result_df = spark.range(1).select(
        seconds_between(start, end),
        truncate_to_month(start),
        truncate_to_quarter(start),
        months_since(date(2024, 12, 31), start),
    )
    assert tuple(result_df.first()) == (3601, date(2025, 3, 1), date(2025, 1, 1), 3)


def test_fingerprint_distinguishes_nulls_and_column_positions(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), ('a', NULL) AS t(x, y)"
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 4
