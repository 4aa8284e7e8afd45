"""Test the fiscal audits based on the invoice access key."""

from datetime import date, datetime
from decimal import Decimal

from billstrata.audits.fiscal import access_key_checks, gold_shared_invoices
from billstrata.sources.schemas import GOLD, SILVER
from tests.builders import (
    make_chassis_number,
    make_silver_row,
    key,
    make_gold_row,
    write_tables,
)

# Synthetic access key for invoice 5 of series 1 in January 2024, without its check digit.
ISSUER = "00000000000100"
ACCESS_KEY_BODY = f"002401{ISSUER}00001000000005000000000"


def test_access_key_checks_flag_each_mismatch_independently(spark, tmp_path):
    # The weighted sum is 5 * 3 + 1 * 4 + 1 * 3 + 1 * 7 + 4 * 9 + 2 * 2 = 69, so the check digit is 11 - 69 % 11 = 8.
    valid_fields = {
        "chave_de_acesso": f"{ACCESS_KEY_BODY}8",
        "issuer_cnpj_number": ISSUER,
        "invoice_series": "1",
        "invoice_number": "05",
    }
    overrides_by_flag = {
        "bad_check_digit": {"chave_de_acesso": f"{ACCESS_KEY_BODY}7"},
        "other_month": {"issuance_date": date(2024, 2, 1)},
        "other_issuer": {"issuer_cnpj_number": "1"},
        "other_series": {"invoice_series": "10"},
        "other_number": {"invoice_number": "6"},
    }
    unflagged_overrides = [
        {},
        {"invoice_series": " ", "issuer_cnpj_number": None},
        {"chave_de_acesso": key(0)},
    ]
    silver_rows = [
        make_silver_row(row_id, **valid_fields | overrides)
        for row_id, overrides in enumerate(
            [*overrides_by_flag.values(), *unflagged_overrides]
        )
    ]

    flagged_rows = access_key_checks(
        spark, write_tables(tmp_path, {SILVER: silver_rows})
    ).collect()
    flags_by_id = {
        row.id: [flag for flag in overrides_by_flag if row[flag]]
        for row in flagged_rows
    }
    assert flags_by_id == {
        row_id: [flag] for row_id, flag in enumerate(overrides_by_flag)
    }


def test_invoice_reassigned_to_another_chassis_is_double_counted(spark, tmp_path):
    reassigned_row = make_silver_row(
        1,
        chassis_serial_number=make_chassis_number(7),
        total_amount=Decimal(120),
        dt_carga=datetime(2024, 2, 1),
    )
    folder = write_tables(
        tmp_path,
        {
            SILVER: [reassigned_row, make_silver_row(2)],
            GOLD: [make_gold_row(1), make_gold_row(2)],
        },
    )
    assert [tuple(row) for row in gold_shared_invoices(spark, folder).collect()] == [
        (key(1), 2, make_chassis_number(7), 220, 100)
    ]
