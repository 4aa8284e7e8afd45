"""Builders for small test tables. All names, codes, keys and tax numbers are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from billstrata.sources.schemas import (
    BRONZE,
    COUNTER_COLUMNS,
    DEALERS,
    DIVISIONS,
    EXTRACT_LINES,
    GOLD,
    INVOICE_KEYS,
    OPERATION_CODES,
    PAYMENT_TERMS,
    PLANTS,
    RAW_BUSINESS_FIELDS,
    RUN_LOG,
    SILVER,
    TARIFF_CODES,
    TableSpec,
)

Record = dict[str, Any]

ISSUED = date(2024, 1, 10)
LOADED = datetime(2024, 1, 11)

LOOKUP_ROWS = {
    OPERATION_CODES: [
        ("6102", 1, "Yes"),
        ("6102", 1, "Yes"),
        ("5102/a", 1, "yes"),
        ("5405", 0, "Yes"),
        ("5405", None, "Yes"),
        ("6949", 1, "No"),
        ("6949", 0, "Yes"),
        (" 7000", 1, "Yes"),
        (None, 1, "Yes"),
    ],
    TARIFF_CODES: [
        (" 8703.80.00 ", 1),
        ("87038000", 0),
        ("87042110", 1),
        ("9999.99.99", 0),
        (None, 1),
    ],
    DEALERS: [
        (77, "Opened Store", " Store 77 ", "Group A"),
        (77, "opened store", "Store 77", "Group B"),
        (88, "Closed Store", "Store 88", "Group A"),
        (66, " Opened Store", "Store 66", "Group A"),
        (99, "Opened Store", "  ", "Group Z"),
        (99, "Opened Store", "Store 99", None),
        (12345678901, "Opened Store", "Long Code", "Group L"),
        (None, "Opened Store", "No Code", "Group N"),
    ],
    PAYMENT_TERMS: [
        ("-", "x"),
        ("Z001", "-"),
        (" z002 ", " 30 days "),
        ("Z002", "60 days"),
        ("Z003", None),
        (" ", "y"),
    ],
    PLANTS: [
        ("P1", "y"),
        ("P1", "x"),
        ("P1", "x"),
        ("P2", " "),
        ("-", "unknown"),
        (None, "none"),
    ],
    DIVISIONS: [
        ("AB", "-"),
        ("-", "Not given"),
        ("CD", ""),
        ("ef", "Fleet"),
        ("EF", "fleet"),
    ],
}


def key(number: int) -> str:
    return f"{number:044d}"


def make_chassis_number(number: int, prefix: str = "L") -> str:
    return f"{prefix}{number:016d}"


def _make_base_row(number: int) -> Record:
    return {
        "id": number,
        "chassis_serial_number": make_chassis_number(number),
        "invoice_number": str(number),
        "issuance_date": ISSUED,
        "total_amount": Decimal(100),
        "ship_to_party_code": "0000000077",
        "chave_de_acesso": key(number),
        "ncm": "87038000",
        "cfop": "6102",
        "source_file": "old.txt",
    }


def make_bronze_row(number: int, **values: Any) -> Record:
    """Build a valid Bronze row with an access key and chassis number derived from `number`."""
    return {**_make_base_row(number), "dt_carga": LOADED, **values}


def make_silver_row(number: int, **values: Any) -> Record:
    """Build a Silver row that qualifies for Gold."""
    return {
        **make_bronze_row(number),
        "id_bronze": number,
        "id_execucao": 1,
        "usuario": "earlier",
        **values,
    }


def make_gold_row(number: int, **values: Any) -> Record:
    """Build the Gold row corresponding to `make_silver_row(number)`."""
    lineage = {"id_silver": number, "dt_carga_silver": LOADED, "dt_carga_gold": LOADED}
    return {
        **_make_base_row(number),
        **lineage,
        "id_execucao": 2,
        "usuario": "earlier",
        **values,
    }


def make_run_log_row(
    number: int, started_at: datetime = LOADED, **values: Any
) -> Record:
    """Build a run log row for a successful Silver load."""
    names = {
        "procedure_name": "load_silver",
        "source_table": BRONZE.name,
        "target_table": SILVER.name,
    }
    timestamps = {"started_at": started_at, "created_at": started_at}
    state = {
        "id_execution": number,
        "execution_status": "SUCCESS",
        "executed_by": "earlier",
    }
    return {
        **names,
        **timestamps,
        **state,
        **dict.fromkeys(COUNTER_COLUMNS, 0),
        **values,
    }


def make_extract_line(**values: str) -> str:
    """Build an extract line from the given raw field values, leaving all other fields empty."""
    return ";".join(values.get(field.name, "") for field in RAW_BUSINESS_FIELDS)


def write_parquet_file(
    path: Path, spec: TableSpec, rows: Iterable[Record | tuple]
) -> None:
    """Write rows to a single Parquet file. Columns marked `added_later` are included only if a row provides them."""
    records = [
        dict(zip(spec.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    provided_columns = {name for record in records for name in record}
    columns = [
        field.name
        for field in spec.fields
        if not field.added_later or field.name in provided_columns
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(spec.schema)).select(columns),
        path,
    )


def write_tables(
    folder: Path, tables: Mapping[TableSpec, Iterable[Record | tuple]]
) -> str:
    """Write a warehouse containing the given tables, plus the default lookup tables unless overridden."""
    for spec, rows in {**LOOKUP_ROWS, **tables}.items():
        write_parquet_file(folder / f"{spec.name}.parquet", spec, rows)
    return str(folder)


def index_by(df: DataFrame, key_column: str, *columns: str) -> dict[Any, Any]:
    """Collect a dict from each key to its column value, or a tuple for several columns. Keys must be unique."""
    rows = df.select(key_column, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


class _EdgeCaseRowGenerator:
    """Generates random rows from low-cardinality values to force ties, duplicates and key collisions."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values: Any) -> Any:
        return self.random.choice(values)

    def mostly(self, default: Any, *alternatives: Any) -> Any:
        return default if self.random.random() < 0.85 else self.pick(*alternatives)

    def skewed(self, upper_bound: int) -> int:
        """Return the hot key 1 a third of the time, otherwise a random integer below `upper_bound`."""
        return 1 if self.random.random() < 1 / 3 else self.random.randrange(upper_bound)

    def load_time(self) -> datetime:
        return self.pick(
            datetime(2024, 12, 31, 23, 59, 59),
            datetime(2025, 1, 1),
            datetime(2025, 3, 9, 2, 30),
        )

    def line(self) -> Record:
        chassis = make_chassis_number(self.skewed(40), self.pick(*"LLLl90-É"))
        access_key = key(self.skewed(150))
        return {
            "chassis_serial_number": self.mostly(
                chassis, f" {chassis} ", "SHORT", "  ", "0" * 17, None
            ),
            "chave_de_acesso": self.mostly(
                access_key,
                f" {access_key}",
                f"{access_key}\n",
                access_key[1:],
                "٣" * 44,
                None,
            ),
            "invoice_number": self.mostly(
                self.pick("99", "100", "007", "40000"), " 99", "a1", "B1", " ", None
            ),
            "issuance_date": self.mostly(
                date(2024, 2, 26) + timedelta(self.pick(0, 0, 3, 5, 40, 95, 250)), None
            ),
            "total_amount": self.mostly(
                Decimal(self.pick("100", "100.01", "50", "200.01", "999")), 0, -5, None
            ),
            "ship_to_party_code": self.mostly(
                self.pick(
                    "0000000077", "0000000088", "0000000099", "1234567890", "cbydbr08"
                ),
                " CBYDBR70",
                "",
                None,
            ),
            "ship_to_party_state": self.pick("SP", "sp", "RJ", " ", None),
            "material": self.mostly(self.pick("M1", "m1 ", "M2", "M3", "M4"), "", None),
            "ncm": self.mostly(
                "8703.80.00", " 87042110", "9999.99.99", "1", "..", None
            ),
            "cfop": self.mostly(
                "6102", " 5102/A ", "5405", "6949", "7000", "6102\t", "", None
            ),
            "payment_condition": self.pick(
                "Z001", "z002", "Z003", "Z9", " - ", "", None
            ),
            "plant_code": self.pick("P1", " p1", "P2", "-", "", None),
            "division": self.pick("AB", "CD", "EF", "-", " ", None),
            "issuer_cnpj_number": self.mostly("1", " 1", "2", "", None),
            "invoice_series": self.mostly("1", "01", None),
            "source_file": self.pick("a.txt", " a.txt", "A.txt", " ", None),
        }

    def stored_line(self, **overrides: str) -> Record:
        """Generate a record that satisfies the not-null and length constraints of Silver and Gold."""
        line = self.line()
        required = {
            "chassis_serial_number": (line["chassis_serial_number"] or "")[:17],
            "chave_de_acesso": (line["chave_de_acesso"] or "")[:44],
            "invoice_number": line["invoice_number"] or "",
            "issuance_date": line["issuance_date"] or ISSUED,
        }
        return {
            **line,
            **required,
            "model_year": self.pick(2024, 2025, 24, None),
            **overrides,
        }

    def bronze(self, number: int) -> Record:
        year = self.pick("2024", " 2025 ", "0024", "24", "n/a", "２０２４", None)
        return make_bronze_row(
            number, **self.line(), model_year=year, dt_carga=self.load_time()
        )

    def silver(self, number: int) -> Record:
        line = self.stored_line(
            chave_de_acesso=self.mostly(key(number + 60), key(number)[1:])
        )
        lineage = {
            "id_bronze": self.random.randrange(500),
            "id_execucao": self.skewed(400),
        }
        return make_silver_row(number * 2, **line, **lineage, dt_carga=self.load_time())

    def gold(self, number: int) -> Record:
        line = self.stored_line(
            chassis_serial_number=make_chassis_number(number, self.pick(*"Ll9-"))
        )
        label_columns = (
            "store_name_crm",
            "dealer_group",
            "payment_condition_description_dim",
            "plant_description",
        )
        labels = {
            name: self.pick("Old", "x", "30 days", None) for name in label_columns
        }
        lineage = {
            "id_silver": self.skewed(130) * 2,
            "dt_carga_silver": self.mostly(self.load_time(), None),
        }
        return make_gold_row(number + 5, **line, **labels, **lineage)

    def run(self, number: int) -> Record:
        started_at = datetime(2024, 3, 8) + timedelta(
            minutes=40 * (number // 3) + self.pick(0, 0, 30)
        )
        status = self.pick(*["SUCCESS"] * 4, "ERROR", "ERROR", "RUNNING")
        seconds = self.pick(0, 7, 8, 4000, None)
        error_codes = (
            "1406",
            " 01406 ",
            "MYSQL 1406 | SQLSTATE 22001",
            "MYSQL 1205 | SQLSTATE hy000",
            "1406\n",
            None,
        )
        return make_run_log_row(
            number,
            started_at,
            procedure_name=self.pick(
                "process_all",
                "load_silver",
                "load_silver",
                "load_gold",
                "enrich_gold",
                "other",
            ),
            execution_status=status,
            executed_by=self.mostly("service", "analyst"),
            finished_at=(
                None
                if seconds is None or status == "RUNNING"
                else started_at + timedelta(seconds=seconds)
            ),
            execution_duration_seconds=seconds,
            source_rows=self.mostly(100, 0),
            rejected_rows=self.mostly(5, 0, 10, 60),
            updated_rows=self.pick(0, 3),
            error_code=self.pick(*error_codes),
            error_message=self.pick("one", "two", None),
        )

    def extract_lines(self) -> list[tuple]:
        raw_lines = [
            make_extract_line(issuance_date=day, total_amount=amount, material=" M1 ")
            for day in ("29.02.2024", " ", "29.02.2025")
            for amount in ("1,5", "-7", "", "1.5")
        ]
        file_arrivals = [
            ("a.txt", 1, 3),
            ("b.txt", 1, 8),
            (" a.txt", 2, 4),
            ("b.txt", 3, 12),
            ("c.txt", 3, 5),
        ]
        lines = [
            (
                file_name,
                line_number,
                datetime(2026, 1, day),
                self.mostly(self.pick(*raw_lines), "", "total;3"),
            )
            for file_name, day, line_count in file_arrivals
            for line_number in range(1, line_count + 1)
        ]
        return sorted(lines + lines[::5], key=lambda line: line[2])


def generate_edge_case_rows(seed: int = 7) -> dict[TableSpec, list]:
    """Generate skewed rows for all non-lookup tables.

    A third of the deliveries share one access key, and many rows share one chassis number.
    """
    generator = _EdgeCaseRowGenerator(seed)
    bronze_rows = [generator.bronze(number) for number in range(1, 400)]
    return {
        BRONZE: bronze_rows
        + [{**row, "id": row["id"] + 1000} for row in bronze_rows[::4]],
        SILVER: [generator.silver(number) for number in range(1, 120)],
        GOLD: [generator.gold(number) for number in range(60)],
        RUN_LOG: [generator.run(number) for number in range(1, 300)],
        EXTRACT_LINES: generator.extract_lines(),
        INVOICE_KEYS: bronze_rows,
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    return write_tables(folder, generate_edge_case_rows(seed))
