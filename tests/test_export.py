"""Test the month-partitioned Gold export."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from billstrata import Warehouse, load_gold
from billstrata.plans.export import GOLD_EXPORT, export_gold, get_month_partition_paths
from billstrata.plans.publish import publish_views
from billstrata.sources.schemas import GOLD, SILVER
from tests.builders import (
    make_chassis_number,
    make_silver_row,
    make_gold_row,
    write_tables,
)
from tests.failures import SimulatedCrash, crash_before_commit

# February's year is mistyped on purpose.
JANUARY = date(2024, 1, 1)
FEBRUARY = date(24, 2, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)


def test_export_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    gold_rows = [
        make_gold_row(1),
        make_gold_row(2, issuance_date=FEBRUARY),
        make_gold_row(3, issuance_date=MARCH),
    ]
    silver_rows = [
        make_silver_row(
            12, chassis_serial_number=make_chassis_number(2), issuance_date=APRIL
        ),
        make_silver_row(4, issuance_date=MARCH),
    ]
    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, {GOLD: gold_rows, SILVER: silver_rows}),
        crash_before_commit(GOLD_EXPORT, commit=2),
    )
    export_table = warehouse.table(GOLD_EXPORT)

    assert export_gold(warehouse) == dict.fromkeys(
        [JANUARY, FEBRUARY, MARCH], "created"
    )
    paths_before = get_month_partition_paths(export_table.snapshot())
    load_gold(warehouse)
    with pytest.raises(SimulatedCrash):
        export_gold(warehouse)
    assert get_month_partition_paths(export_table.snapshot()) == paths_before

    assert export_gold(warehouse) == {
        JANUARY: "kept",
        FEBRUARY: "removed",
        MARCH: "replaced",
        APRIL: "created",
    }
    paths_after = get_month_partition_paths(export_table.snapshot())
    assert paths_after[JANUARY] == paths_before[JANUARY]
    ids_by_month = {
        month: sorted(pq.read_table(path)["id"].to_pylist())
        for month, path in paths_after.items()
    }
    assert ids_by_month == {JANUARY: [1], MARCH: [3, 4], APRIL: [2]}
    publish_views(warehouse, "exported")
    for exported_df in (
        export_table.read(),
        spark.newSession().table("exported.gold_by_month"),
    ):
        assert sorted(exported_df.collect()) == sorted(
            warehouse.table(GOLD).read().collect()
        )

    load_gold(warehouse)
    assert export_gold(warehouse) == dict.fromkeys([JANUARY, MARCH, APRIL], "kept")
    assert get_month_partition_paths(export_table.snapshot()) == paths_after
