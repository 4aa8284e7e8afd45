"""Tests for the billing reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from billstrata.reports import billing, history
from billstrata.sources.schemas import BRONZE, GOLD, SILVER
from tests.builders import (
    ISSUED,
    make_chassis_number,
    make_bronze_row,
    make_silver_row,
    key,
    make_gold_row,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
DEALER = "0000000077"


def test_dealer_subtotals_use_current_mapping_and_fall_back_to_stored_labels(answer):
    gold_rows = [
        make_gold_row(1, store_name_crm="Old"),
        make_gold_row(2, ship_to_party_code="0000000088", dealer_group="Group A"),
        make_gold_row(
            3,
            ship_to_party_code=None,
            issuance_date=date(2024, 2, 29),
            total_amount=None,
        ),
    ]
    assert answer(billing.dealer_billing_subtotals, {GOLD: gold_rows}) == {
        ("store", JANUARY, "Group A", "Store 77", 1, 100),
        ("store", JANUARY, "Group A", None, 1, 100),
        ("group", JANUARY, "Group A", None, 2, 200),
        ("month", JANUARY, None, None, 2, 200),
        *((level, FEBRUARY, None, None, 1, 0) for level in ("store", "group", "month")),
        ("total", None, None, None, 3, 200),
    }
    assert not answer(billing.dealer_billing_subtotals, {GOLD: []})


def test_origin_totals_distinguish_null_values_from_subtotals(answer):
    gold_rows = [
        make_gold_row(1, ship_to_party_state="sp"),
        make_gold_row(
            2,
            ship_to_party_state="SP",
            chassis_serial_number=make_chassis_number(2, "É"),
            total_amount=None,
        ),
    ]
    origin_totals = [
        (False, "Importado", 1, 100, 100.0),
        (False, None, 1, 0, None),
        (True, None, 2, 100, 100.0),
    ]
    assert answer(billing.origin_state_totals, {GOLD: gold_rows}) == {
        (all_origins, state is None, all_years, origin, state, None, *metrics)
        for all_origins, origin, *metrics in origin_totals
        for state in ("SP", None)
        for all_years in (False, True)
    }


def test_top_models_break_ties_by_amount_then_name(answer):
    sales = [("d", 1), ("D ", 1), ("C", 9), ("B", 5), ("A", 5), (" ", 99)]
    gold_rows = [
        make_gold_row(
            row_id,
            material=material,
            total_amount=Decimal(amount),
            ship_to_party_state="sp",
        )
        for row_id, (material, amount) in enumerate(sales)
    ]
    gold_rows[0]["issuance_date"] = date(2024, 3, 31)
    next_quarter_row = make_gold_row(
        9, material="B", ship_to_party_state="SP", issuance_date=APRIL
    )
    assert answer(
        billing.top_models_by_state, {GOLD: [*gold_rows, next_quarter_row]}
    ) == {
        (JANUARY, "SP", 1, "D", 2, 2, 0.4),
        (JANUARY, "SP", 2, "C", 1, 9, 0.2),
        (JANUARY, "SP", 3, "A", 1, 5, 0.2),
        (APRIL, "SP", 1, "B", 1, 100, 1.0),
    }


def test_payment_terms_mix_compares_with_previous_calendar_month(answer):
    sales = [
        (JANUARY, "z002"),
        (JANUARY, "-"),
        (FEBRUARY, None),
        (FEBRUARY, "Z001"),
        (APRIL, "Z001"),
    ]
    gold_rows = [
        make_gold_row(row_id, issuance_date=day, payment_condition=code)
        for row_id, (day, code) in enumerate(sales)
    ]
    assert answer(billing.payment_terms_mix, {GOLD: gold_rows}) == {
        (JANUARY, None, "Z002", "30 days", 1, 100, 0.5, None),
        (JANUARY, None, None, None, 1, 100, 0.5, None),
        (FEBRUARY, None, None, None, 1, 100, 0.5, 0.5),
        (FEBRUARY, None, "Z001", None, 1, 100, 0.5, 0.0),
        (APRIL, None, "Z001", None, 1, 100, 1.0, None),
    }


def test_daily_billing_fills_missing_dates_and_rolling_window_spans_months(answer):
    gold_rows = [
        make_gold_row(1, plant_code="-", issuance_date=date(2024, 1, 31)),
        make_gold_row(
            2, plant_code=" ", issuance_date=date(2024, 2, 2), total_amount=Decimal(5)
        ),
    ]
    metrics_by_date = {
        row[1]: row[2:]
        for row in answer(billing.plant_daily_billing, {GOLD: gold_rows})
        if row[0] is None
    }
    assert sorted(metrics_by_date) == [
        JANUARY + timedelta(offset) for offset in range(31 + 29)
    ]
    assert [metrics_by_date[date(2024, 1, day)] for day in (30, 31)] == [
        (0, 0, 0, 0, 0),
        (1, 100, 1, 100, 1),
    ]
    assert [metrics_by_date[date(2024, 2, day)] for day in (1, 2, 6, 7, 9)] == [
        (0, 0, 0, 0, 1),
        (1, 5, 1, 5, 2),
        (0, 0, 1, 5, 2),
        (0, 0, 1, 5, 1),
        (0, 0, 1, 5, 0),
    ]


def test_price_outliers_are_strictly_below_half_or_above_twice_the_median(answer):
    amounts = [*map(Decimal, ("49.99", "50", "99", "101", "200", "200.01", "0")), None]
    gold_rows = [
        make_gold_row(row_id, material="m ", total_amount=amount)
        for row_id, amount in enumerate(amounts)
    ]
    small_group_rows = [
        make_gold_row(10 + power, material="N", total_amount=Decimal(10**power))
        for power in range(4)
    ]
    assert answer(billing.price_outliers, {GOLD: gold_rows + small_group_rows}) == {
        (row_id, make_chassis_number(row_id), "M", amounts[row_id], 100.0, 6, direction)
        for row_id, direction in ((0, "low"), (5, "high"), (6, "low"))
    }


def make_rebilled_invoices():
    """Return one vehicle's invoices, which sort as IDs 3, 1, 2, 4, plus an internal invoice the reports exclude."""
    same_chassis = {"chassis_serial_number": make_chassis_number(1).lower()}
    return [
        make_silver_row(1, invoice_number="99", total_amount=Decimal(130)),
        make_silver_row(
            2, **same_chassis, invoice_number="99", total_amount=Decimal(120)
        ),
        make_silver_row(3, **same_chassis, invoice_number="100"),
        make_silver_row(
            4,
            **same_chassis,
            issuance_date=FEBRUARY,
            total_amount=None,
            ship_to_party_code=" "
        ),
        make_silver_row(
            5, **same_chassis, issuance_date=MARCH, ship_to_party_code="CBYDBR08"
        ),
    ]


def test_invoice_history_sorts_invoice_numbers_lexicographically(answer):
    assert answer(
        history.chassis_invoice_history, {SILVER: make_rebilled_invoices()}
    ) == {
        (3, make_chassis_number(1), 1, ISSUED, ISSUED, False, 100, None),
        (1, make_chassis_number(1), 2, ISSUED, ISSUED, False, 130, 30),
        (2, make_chassis_number(1), 3, ISSUED, FEBRUARY, False, 120, -10),
        (4, make_chassis_number(1), 4, FEBRUARY, None, True, None, None),
    }


def test_rebilling_flows_pair_consecutive_invoices_and_skip_placeholder_chassis(answer):
    placeholder_rows = [
        make_silver_row(row_id, chassis_serial_number="0" * 17) for row_id in (8, 9)
    ]
    assert answer(
        history.rebilling_flows, {SILVER: make_rebilled_invoices() + placeholder_rows}
    ) == {
        (DEALER, DEALER, 2, 1, 0.0, 20),
        (DEALER, "", 1, 1, 22.0, 0),
    }


def test_point_in_time_gold_includes_only_records_loaded_before_as_of_date(answer):
    bronze_rows = [
        make_bronze_row(1),
        make_bronze_row(
            2,
            chassis_serial_number=make_chassis_number(1).lower(),
            dt_carga=datetime(2025, 1, 1),
        ),
        make_bronze_row(
            2, id=3, ship_to_party_code=" ", dt_carga=datetime(2025, 12, 31, 23, 59, 59)
        ),
        make_bronze_row(4, dt_carga=None),
    ]
    expected_ids = {date(2025, 1, 1): 1, date(2025, 7, 1): 2, date(2026, 1, 1): 1}
    assert answer(history.gold_as_known_at, {BRONZE: bronze_rows}) == {
        (as_of_date, make_chassis_number(1), row_id, key(row_id), DEALER, ISSUED, 100)
        for as_of_date, row_id in expected_ids.items()
    }


def test_monthly_restatement_reconciles_opening_and_closing_totals(answer):
    silver_rows = [
        make_silver_row(
            11,
            chassis_serial_number=make_chassis_number(1),
            issuance_date=FEBRUARY,
            total_amount=Decimal(150),
        ),
        make_silver_row(
            12,
            chassis_serial_number=make_chassis_number(2),
            issuance_date=date(2024, 1, 31),
            total_amount=None,
        ),
        make_silver_row(3, total_amount=Decimal(999)),
        make_silver_row(4, issuance_date=FEBRUARY, total_amount=Decimal(7)),
    ]
    assert answer(
        history.monthly_restatement,
        {SILVER: silver_rows, GOLD: map(make_gold_row, (1, 2, 3))},
    ) == {
        (JANUARY, 3, 2, 300, 0, 0, 100, -100, 100),
        (FEBRUARY, 0, 2, 0, 7, 150, 0, 0, 157),
    }


def test_stock_ageing_buckets_have_inclusive_bounds(answer):
    stock_rows = [
        make_silver_row(
            age, issuance_date=APRIL - timedelta(age), ship_to_party_code=" cbydbr70"
        )
        for age in (30, 31, 90, 91, 180, 181, 200)
    ]
    sold_row = make_silver_row(
        1, chassis_serial_number=make_chassis_number(200), issuance_date=APRIL
    )
    gold_row = make_gold_row(31, chassis_serial_number=make_chassis_number(31).lower())
    assert answer(
        history.internal_stock_ageing,
        {SILVER: [*stock_rows, sold_row], GOLD: [gold_row]},
    ) == {
        ("CBYDBR70", "0-30", 1, 100, 30, 0),
        ("CBYDBR70", "31-90", 2, 200, 90, 1),
        ("CBYDBR70", "91-180", 2, 200, 180, 0),
        ("CBYDBR70", "181+", 1, 100, 181, 0),
    }
