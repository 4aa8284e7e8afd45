"""Test the audits on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from billstrata.audits import bronze, gold, labels, lineage, silver
from billstrata.sources.schemas import BRONZE, GOLD, RUN_LOG, SILVER
from tests.builders import (
    LOADED,
    make_chassis_number,
    make_bronze_row,
    make_silver_row,
    key,
    make_run_log_row,
    make_gold_row,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LATER = datetime(2024, 2, 1)


def test_quality_by_file_deduplicates_across_files(answer):
    rows = [
        make_bronze_row(1, source_file=" a"),
        make_bronze_row(2, source_file="a", cfop=None, dt_carga=LATER),
        make_bronze_row(3, source_file="A", chave_de_acesso=key(1)),
        make_bronze_row(4, source_file=" ", chave_de_acesso=key(1), dt_carga=None),
        make_bronze_row(5, source_file=None, dt_carga=None),
    ]
    assert answer(bronze.bronze_quality_by_file, {BRONZE: rows}) == {
        ("a", LOADED, 2, 1, 1, 0, 0.5),
        ("A", LOADED, 1, 0, 0, 1, 0.0),
        (None, None, 2, 0, 1, 1, 0.0),
    }


def test_superseded_rows_are_ranked_by_load_time_then_id(answer):
    overrides_by_id = {
        1: {"material": " ", "invoice_number": " 1 "},
        2: {"ncm": "8703.80.00"},
        3: {},
        4: {"dt_carga": None},
        5: {"dt_carga": LATER, "cfop": "5405"},
    }
    rows = [
        make_bronze_row(1, id=row_id, **overrides)
        for row_id, overrides in overrides_by_id.items()
    ]
    assert answer(bronze.bronze_superseded, {BRONZE: rows}) == {
        (2, key(1), 2, 3, False),
        (1, key(1), 3, 3, True),
        (4, key(1), 4, 3, True),
    }


def test_schema_violations_count_code_points_after_cleaning(answer):
    rows = [
        make_bronze_row(
            1,
            material=f" {'é' * 12} ",
            ncm="12345.67890",
            model_year="far too long for a year",
        ),
        make_bronze_row(
            2, item_categoy="123456789\t", invoice_number="  ", dt_carga=None
        ),
    ]
    assert answer(bronze.bronze_schema_violations, {BRONZE: rows}) == {
        (2, "item_category", "too_long", 10, 9),
        (2, "invoice_number", "missing", None, None),
        (2, "dt_carga", "missing", None, None),
    }


def test_column_profile_by_load_month(answer):
    month_end = datetime(2024, 1, 31, 23, 59, 59)
    materials = [None, "", "  ", " - ", "ab ", "ab", "AB", "é😀x"]
    rows = [
        make_bronze_row(row_id, material=material, dt_carga=month_end)
        for row_id, material in enumerate(materials)
    ]
    profile = answer(
        bronze.bronze_column_profile,
        {BRONZE: [*rows, make_bronze_row(9, dt_carga=None)]},
    )
    assert {row for row in profile if row[1] == "material"} == {
        (JANUARY, "material", 8, 1, 2, 1, 2, 4, 3),
        (None, "material", 1, 1, 0, 0, 0, 0, 0),
    }
    assert len(profile) == 2 * sum(field.is_text for field in BRONZE.fields)


def test_fiscal_code_gaps_report_reason_and_recoverable_rows(answer):
    rows = [
        make_bronze_row(1, cfop="5405"),
        make_bronze_row(2, cfop=" 5405", invoice_number=None),
        make_bronze_row(3, cfop="6949"),
        make_bronze_row(4, cfop="7000", ncm="9999.99.99"),
        make_bronze_row(5, ncm=".."),
        make_bronze_row(6),
    ]
    assert answer(bronze.fiscal_code_gaps, {BRONZE: rows}) == {
        ("cfop", "5405", "inactive", 2, 1),
        ("cfop", "6949", "not_vehicle", 1, 1),
        ("cfop", "7000", "unknown", 1, 0),
        ("ncm", "99999999", "inactive", 1, 0),
        ("ncm", None, "missing", 1, 1),
    }


def test_access_key_conflicts_ignore_case_and_blanks(answer):
    records = [
        (1, "b", "1"),
        (1, " A", "1"),
        (1, "", None),
        (2, "a", "7"),
        (2, "A ", " "),
        (0, None, "7"),
        (0, " ", "07"),
    ]
    rows = [
        make_bronze_row(
            row_id,
            chave_de_acesso=key(key_id),
            chassis_serial_number=chassis,
            invoice_number=invoice_number,
        )
        for row_id, (key_id, chassis, invoice_number) in enumerate(records)
    ]
    expected = {(key(1), 3, 2, 1, "A", "B"), (key(0), 2, 0, 2, None, None)}
    assert answer(bronze.access_key_conflicts, {BRONZE: rows}) == expected


def test_invoice_number_gaps_combine_bronze_and_silver_per_series(answer):
    records = [
        *(
            ("1", invoice_number)
            for invoice_number in ("001", " 2", "2", "9", "4x", "1234567890")
        ),
        ("01", "4"),
        (" ", "20"),
    ]
    rows = [
        make_bronze_row(
            row_id,
            issuer_cnpj_number=" 7",
            invoice_series=series,
            invoice_number=invoice_number,
        )
        for row_id, (series, invoice_number) in enumerate(records)
    ]
    tables = {
        BRONZE: rows,
        SILVER: [make_silver_row(7, issuer_cnpj_number="7", invoice_series="1")],
    }
    assert answer(bronze.invoice_number_gaps, tables) == {
        ("7", "1", 3, 6, 4),
        ("7", "1", 8, 8, 1),
    }


def test_revalidation_flags_each_rule_violation(answer):
    rows = [
        make_silver_row(1),
        make_silver_row(2, cfop="5405", ncm=None),
        make_silver_row(3, chave_de_acesso="12", invoice_number=" "),
    ]
    assert answer(
        silver.silver_revalidate,
        {SILVER: rows, GOLD: [make_gold_row(2), make_gold_row(8, id_silver=2)]},
    ) == {
        (2, key(2), True, True, False, False, False, True),
        (3, "12", False, False, False, True, True, False),
    }


def test_silver_change_feed_includes_only_business_column_changes(answer):
    bronze_rows = [
        make_bronze_row(
            1, id=11, dt_carga=LATER, source_file="new.txt", ncm="8703.80.00"
        ),
        make_bronze_row(2, id=12, total_amount=None, item_categoy="z"),
        make_bronze_row(2, id=5, material="beaten"),
        make_bronze_row(3, id=13, material="m"),
        make_bronze_row(4),
    ]
    silver_rows = [
        make_silver_row(1),
        make_silver_row(2),
        make_silver_row(3, material="m "),
        make_silver_row(9),
    ]
    assert answer(
        silver.silver_change_feed, {BRONZE: bronze_rows, SILVER: silver_rows}
    ) == {
        (key(2), "update", 2, 12, "item_category,total_amount", 100, None),
        (key(3), "update", 3, 13, "material", 100, 100),
        (key(4), "insert", None, 4, None, None, 100),
    }


def test_silver_row_outcome_uses_first_matching_reason(answer):
    same_chassis = {"chassis_serial_number": make_chassis_number(1).lower()}
    rows = [
        make_silver_row(1, invoice_number="99", ship_to_party_code=""),
        make_silver_row(2, **same_chassis, invoice_number="100"),
        make_silver_row(3, **same_chassis, ship_to_party_code=" cbydbr0k"),
        make_silver_row(4, ship_to_party_code=None),
        make_silver_row(5, chave_de_acesso="5", ship_to_party_code=None),
        make_silver_row(6, chave_de_acesso="6", chassis_serial_number="SHORT"),
    ]
    assert answer(silver.silver_row_fates, {SILVER: rows}) == {
        (1, "current", 1),
        (2, "superseded", 1),
        (3, "internal", 1),
        (4, "no_destination", None),
        (5, "bad_access_key", None),
        (6, "bad_chassis", None),
    }


def test_gold_change_plan_reports_each_change_reason(answer):
    older_invoice = make_silver_row(
        13, chassis_serial_number=make_chassis_number(3).lower(), issuance_date=JANUARY
    )
    tables = {
        SILVER: [
            make_silver_row(1),
            make_silver_row(2),
            older_invoice,
            make_silver_row(4),
        ],
        GOLD: [
            make_gold_row(1),
            make_gold_row(2, dt_carga_silver=None),
            make_gold_row(3),
            make_gold_row(5),
        ],
    }
    assert answer(gold.gold_change_plan, tables) == {
        (make_chassis_number(1), 1, 1, 1, "unchanged", False, False),
        (make_chassis_number(2), 2, 2, 2, "reloaded", True, False),
        (make_chassis_number(3).lower(), 13, 3, 3, "other_invoice", True, True),
        (make_chassis_number(4), 4, None, None, "new", True, False),
    }


def test_stale_vehicles_report_source_invoice_status(answer):
    rows = [
        make_silver_row(2, chassis_serial_number=make_chassis_number(5).lower()),
        make_silver_row(3, chave_de_acesso="3", ship_to_party_code=None),
        make_silver_row(4, ship_to_party_code=None),
    ]
    reasons = {
        1: "source_deleted",
        2: "chassis_changed",
        3: "malformed",
        4: "destination_excluded",
    }
    actual = answer(
        gold.gold_stale_vehicles, {SILVER: rows, GOLD: map(make_gold_row, range(1, 6))}
    )
    assert actual == {
        (row_id, make_chassis_number(row_id), row_id, 100, reason)
        for row_id, reason in reasons.items()
    }


def test_drift_compares_cleaned_values_only_where_lineage_matches(answer):
    silver_rows = [
        make_silver_row(1, material=" ", model_year=24, ncm="8703.80.00"),
        make_silver_row(
            2, total_amount=Decimal("100.01"), material="m", ship_to_party_code=None
        ),
        make_silver_row(3, material="reloaded", dt_carga=LATER),
    ]
    gold_rows = [
        make_gold_row(1),
        make_gold_row(2, material="M"),
        make_gold_row(3),
        make_gold_row(4),
    ]
    assert answer(gold.gold_silent_drift, {SILVER: silver_rows, GOLD: gold_rows}) == {
        (
            2,
            make_chassis_number(2),
            2,
            "material,ship_to_party_code,total_amount",
            100,
            Decimal("100.01"),
        )
    }


def test_lookup_conflicts_count_usable_rows_and_vehicles(answer):
    assert answer(
        labels.lookup_key_conflicts,
        {GOLD: [make_gold_row(1, plant_code=" p1"), make_gold_row(2)]},
    ) == {
        ("dealer", "0000000077", 2, 2, 2),
        ("dealer", "0000000099", 2, 2, 0),
        ("payment", "Z002", 2, 2, 0),
        ("plant", "P1", 3, 2, 1),
        ("division", "EF", 2, 2, 0),
    }


def test_lookup_gaps_distinguish_missing_unknown_and_unusable_codes(answer):
    gold_rows = [
        make_gold_row(
            1,
            payment_condition="-",
            plant_code="p2",
            plant_description="Old",
            division="-",
        ),
        make_gold_row(
            2,
            ship_to_party_code="0000000088",
            dealer_group="Old",
            payment_condition="Z9",
            division="CD",
        ),
    ]
    assert answer(labels.enrich_lookup_gaps, {GOLD: gold_rows}) == {
        ("dealer", "0000000088", "unusable", 1, 1),
        ("payment", "-", "no_code", 1, 0),
        ("payment", "Z9", "unknown", 1, 0),
        ("plant", "P2", "unusable", 1, 1),
        ("plant", None, "no_code", 1, 0),
        ("division", "CD", "unusable", 1, 0),
    }


def test_enrich_change_feed_reports_set_replaced_and_cleared_labels(answer):
    gold_row = make_gold_row(
        1, ship_to_party_code="0000000099", store_name_crm="Old", dealer_group="GROUP Z"
    )
    assert answer(
        labels.enrich_change_feed, {GOLD: [{**gold_row, "plant_description": "Stays"}]}
    ) == {
        (1, "store_name_crm", make_chassis_number(1), "Old", None, "cleared"),
        (1, "dealer_group", make_chassis_number(1), "GROUP Z", "Group Z", "replaced"),
        (1, "origem_chassi", make_chassis_number(1), None, "Importado", "set"),
    }


def test_reconciliation_deduplicates_each_layer_and_prefers_silver_month(answer):
    tables = {
        BRONZE: [
            make_bronze_row(1),
            make_bronze_row(1, id=9, total_amount=Decimal(7), dt_carga=None),
            make_bronze_row(2, issuance_date=None, total_amount=None),
            make_bronze_row(3, chave_de_acesso="3"),
        ],
        SILVER: [
            make_silver_row(1, issuance_date=date(2024, 2, 29)),
            make_silver_row(4, total_amount=None),
        ],
        GOLD: [
            make_gold_row(1),
            make_gold_row(8, chave_de_acesso=key(1), total_amount=Decimal(90)),
            make_gold_row(4),
        ],
    }
    assert answer(lineage.layer_reconciliation, tables) == {
        (FEBRUARY, True, True, True, 1, 100, 100, 90, 1),
        (None, True, False, False, 1, 0, 0, 0, 0),
        (JANUARY, False, True, True, 1, 0, 0, 100, 0),
    }


def test_lineage_trace_stops_at_first_broken_link(answer):
    tables = {
        BRONZE: [make_bronze_row(1), make_bronze_row(2, chave_de_acesso=None)],
        SILVER: [
            make_silver_row(1),
            make_silver_row(2),
            make_silver_row(3),
            make_silver_row(4, dt_carga=LATER),
        ],
        GOLD: map(make_gold_row, range(1, 6)),
        RUN_LOG: [make_run_log_row(1, LATER)],
    }
    assert answer(lineage.lineage_trace, tables) == {
        (
            1,
            make_chassis_number(1),
            1,
            1,
            "old.txt",
            LOADED,
            2,
            None,
            1,
            LATER,
            "complete",
        ),
        (
            2,
            make_chassis_number(2),
            2,
            2,
            "old.txt",
            LOADED,
            2,
            None,
            1,
            LATER,
            "key_mismatch",
        ),
        (
            3,
            make_chassis_number(3),
            3,
            3,
            None,
            None,
            2,
            None,
            1,
            LATER,
            "bronze_missing",
        ),
        (
            4,
            make_chassis_number(4),
            4,
            4,
            None,
            None,
            2,
            None,
            1,
            LATER,
            "silver_reloaded",
        ),
        (
            5,
            make_chassis_number(5),
            5,
            None,
            None,
            None,
            2,
            None,
            None,
            None,
            "silver_missing",
        ),
    }
