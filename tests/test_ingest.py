"""Test ingestion of extract files into Bronze."""

import os
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from billstrata import Warehouse
from billstrata.plans.ingest import FILE_RECEIPTS, LINE_QUARANTINE, ingest_lines
from billstrata.sources.extracts import read_landing_files
from billstrata.sources.schemas import BRONZE, EXTRACT_LINES, RAW_BUSINESS_FIELDS
from tests.brute_force import read_table_rows
from tests.builders import index_by, make_bronze_row, make_extract_line, write_tables
from tests.failures import SimulatedCrash, crash_before_commit

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)

# Synthetic lines, some intentionally malformed.
VALID_LINE = make_extract_line(
    material=' "M1 ', issuance_date=" 05.01.2026", total_amount="10,5"
)
LINES = [
    (" new.txt", 1, LATE, make_extract_line(material="edited")),
    (" new.txt", 1, EARLY, VALID_LINE),
    (" new.txt", 1, EARLY, VALID_LINE),
    (" new.txt", 2, EARLY, VALID_LINE),
    (" new.txt", 3, EARLY, make_extract_line(cap_ocup_max="500")),
    ("broken.txt", 1, LATE, ""),
    ("broken.txt", 2, LATE, make_extract_line(description='"a;b"')),
    ("old.txt", 1, EARLY, VALID_LINE),
]


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path,
        {BRONZE: [make_bronze_row(50, source_file=" old.txt ")], EXTRACT_LINES: LINES},
    )


def run_ingest(warehouse):
    return ingest_lines(warehouse, warehouse.read(EXTRACT_LINES))


def assert_ingested_once(warehouse):
    ingested_row = (' "M1 ', "", date(2026, 1, 5), EARLY)
    existing_row = (None, None, date(2024, 1, 10), datetime(2024, 1, 11))
    bronze_by_id = index_by(
        warehouse.read(BRONZE),
        "id",
        "material",
        "description",
        "issuance_date",
        "dt_carga",
    )
    assert bronze_by_id == {50: existing_row, 51: ingested_row, 52: ingested_row}
    assert index_by(warehouse.read(LINE_QUARANTINE), "line_text", "status") == {
        LINES[4][3]: "bad_value",
        LINES[5][3]: "bad_field_count",
        LINES[6][3]: "bad_field_count",
    }
    assert index_by(warehouse.read(FILE_RECEIPTS), *FILE_RECEIPTS.names) == {
        " new.txt": (EARLY, 2, 0, 1, Decimal(21)),
        "broken.txt": (LATE, 0, 2, 0, 0),
    }


def test_ingest_is_idempotent(spark, folder):
    warehouse = Warehouse(spark, folder)
    assert (run_ingest(warehouse).count(), run_ingest(warehouse).count()) == (5, 0)
    assert_ingested_once(warehouse)


def test_ingest_resumes_after_crash(spark, folder):
    for spec in (BRONZE, LINE_QUARANTINE, FILE_RECEIPTS):
        with pytest.raises(SimulatedCrash):
            run_ingest(Warehouse(spark, folder, gate=crash_before_commit(spec)))
    warehouse = Warehouse(spark, folder)
    run_ingest(warehouse)
    assert_ingested_once(warehouse)


def test_bronze_rows_round_trip_through_extract_format(
    spark, data_root, tmp_path, as_if_large
):
    def serialize(value):
        if isinstance(value, date):
            return value.strftime("%d.%m.%Y")
        return (
            value
            if isinstance(value, str)
            else "" if value is None else str(value).replace(".", ",")
        )

    column_names, text_flags = zip(
        *((field.name, field.is_text) for field in RAW_BUSINESS_FIELDS)
    )
    # The extract format cannot distinguish null from an empty string, and cannot escape its delimiter.
    rows = [
        tuple(
            (value or "").replace(";", ",") if is_text else value
            for is_text, value in zip(text_flags, row)
        )
        for row in read_table_rows(data_root / "sf0.001", BRONZE, *column_names)
    ]
    lines = [
        ("all.txt", line_number, EARLY, ";".join(map(serialize, row)))
        for line_number, row in enumerate(rows, start=1)
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, {EXTRACT_LINES: lines}))
    run_ingest(warehouse)
    assert index_by(warehouse.read(BRONZE), "id", *column_names) == dict(
        enumerate(rows, start=1)
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a+b c.txt": [f"line {i} é" * (i % 4) for i in range(300)],
        "d.txt": ["x", "", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
        os.utime(tmp_path / name, (0, LATE.replace(tzinfo=UTC).timestamp()))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    expected = [
        (name, line_number, LATE, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert (
        sorted(map(tuple, read_landing_files(session, str(tmp_path)).collect()))
        == expected
    )
