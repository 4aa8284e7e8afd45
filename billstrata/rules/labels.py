"""Vehicle enrichment labels, derived from four lookup tables and the chassis number.

If a vehicle's code has no usable lookup row, its existing label is preserved.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, lpad, struct, upper

from billstrata.functions.text import blank_to_null, unknown_to_null
from billstrata.operators.checkpoints import checkpoint_with_count
from billstrata.operators.joins import summary_join
from billstrata.rules.identifiers import chassis_origin
from billstrata.sources.schemas import (
    DEALERS,
    DIVISIONS,
    PAYMENT_TERMS,
    PLANTS,
    TableSpec,
)
from billstrata.sources.warehouse import Warehouse

# The status of an active store, and the length to which the ERP pads its party codes.
OPEN_STORE_STATUS = "Opened Store"
PARTY_CODE_LENGTH = 10

# Prefix of the columns in which `LabelBook.propose` returns the enriched label values.
PROPOSED_PREFIX = "new_"


@dataclass(frozen=True)
class Lookup:
    """A lookup table definition: `code` joins to Gold's `gold_code`, and the `texts` columns populate Gold's `labels`.

    `known` trims a code or label value and converts blank or placeholder values to null.
    """

    name: str
    table: TableSpec
    gold_code: str
    code: str
    labels: tuple[str, ...]
    texts: tuple[str, ...]
    known: Callable[[str], Column] = blank_to_null

    def vehicle_code(self) -> Column:
        """Return the normalized join key for a Gold row, or null if its code is missing."""
        return upper(self.known(self.gold_code))

    def listed_code(self) -> Column:
        """Return the join key for a lookup row, normalized to match `vehicle_code`."""
        return upper(self.known(self.code))

    def usable(self) -> Column:
        """Check whether a lookup row is eligible to supply a label."""
        return self.known(self.texts[0]).isNotNull()

    def entries(self, lookup_df: DataFrame) -> DataFrame:
        """Project the table to the common lookup schema: `lookup`, `code`, `label` (array of `texts`) and `usable`."""
        return lookup_df.select(
            lit(self.name).alias("lookup"),
            self.listed_code().alias("code"),
            array(*map(self.known, self.texts)).alias("label"),
            self.usable().alias("usable"),
        )


class _DealerLookup(Lookup):
    """Lookup with numeric dealer codes. Every open store is usable, even if its blank values clear existing labels."""

    def listed_code(self) -> Column:
        return lpad(col(self.code).cast("string"), PARTY_CODE_LENGTH, "0")

    def usable(self) -> Column:
        return upper("status_store").eqNullSafe(OPEN_STORE_STATUS.upper())


DEALER_LOOKUP = _DealerLookup(
    "dealer",
    DEALERS,
    gold_code="ship_to_party_code",
    code="sap_code",
    labels=("store_name_crm", "dealer_group"),
    texts=("store_name_crm", "dealer_group"),
)
PAYMENT_LOOKUP = Lookup(
    "payment",
    PAYMENT_TERMS,
    gold_code="payment_condition",
    code="cond_pgto_sap",
    labels=("payment_condition_description_dim",),
    texts=("payment_term_description",),
    known=unknown_to_null,
)
PLANT_LOOKUP = Lookup(
    "plant",
    PLANTS,
    gold_code="plant_code",
    code="plant_code",
    labels=("plant_description",),
    texts=("plant_description",),
    known=unknown_to_null,
)
DIVISION_LOOKUP = Lookup(
    "division",
    DIVISIONS,
    gold_code="division",
    code="sales_order_type",
    labels=("division_description",),
    texts=("sales_order_type_description",),
)
LOOKUPS = (DEALER_LOOKUP, PAYMENT_LOOKUP, PLANT_LOOKUP, DIVISION_LOOKUP)

# The label columns set by each enrichment step. Counts are reported per step.
LABELS_BY_STEP = {
    "dealer": DEALER_LOOKUP.labels,
    "payment": PAYMENT_LOOKUP.labels,
    "plant": PLANT_LOOKUP.labels,
    "origem_chassi": ("origem_chassi",),
    "division": DIVISION_LOOKUP.labels,
}


def read_lookup_entries(
    warehouse: Warehouse, lookups: Iterable[Lookup] = LOOKUPS
) -> DataFrame:
    """Union the `Lookup.entries` of the given lookup tables, dropping rows with a null code."""
    entry_dfs = (lookup.entries(warehouse.read(lookup.table)) for lookup in lookups)
    return reduce(DataFrame.union, entry_dfs).filter("code IS NOT NULL")


def deduplicate_lookup_entries(entries: DataFrame) -> DataFrame:
    """Return one usable `label` per `lookup` and `code`, taking the minimum so that reruns are deterministic."""
    return (
        entries.filter("usable")
        .groupBy("lookup", "code")
        .agg(F.min("label").alias("label"))
    )


def has_label_changes(labels: Iterable[str]) -> Column:
    """Check whether any label differs from its proposed value. The comparison is case-sensitive and null-safe."""
    return F.expr(
        " OR ".join(
            f"{name} IS DISTINCT FROM {PROPOSED_PREFIX}{name}" for name in labels
        )
    )


@dataclass(frozen=True)
class LabelBook:
    """Deduplicated labels from several lookups, checkpointed as a single DataFrame with a known row count.

    Every pass of a job sees the same labels even if a lookup table is edited mid-run, and all lookup joins
    reuse one broadcast.
    """

    lookups: tuple[Lookup, ...]
    labels: DataFrame
    size: int

    @classmethod
    def read(
        cls, warehouse: Warehouse, lookups: tuple[Lookup, ...] = LOOKUPS
    ) -> "LabelBook":
        deduplicated_df = deduplicate_lookup_entries(
            read_lookup_entries(warehouse, lookups)
        )
        return cls(
            lookups,
            *checkpoint_with_count(
                deduplicated_df.selectExpr("concat(lookup, ':', code)", "label")
            ),
        )

    def propose(self, gold: DataFrame) -> DataFrame:
        """Add the enriched label values as prefixed columns, leaving the existing labels unchanged."""
        return self._labelled(gold, PROPOSED_PREFIX)

    def apply(self, gold: DataFrame) -> DataFrame:
        """Overwrite the labels with their enriched values. Missing label columns are treated as null."""
        return self._labelled(gold, "")

    def _labelled(self, gold: DataFrame, prefix: str) -> DataFrame:
        # Pack the row into a struct so that each join copies it as one value instead of column by column.
        join_keys = (
            concat(lit(f"{lookup.name}:"), lookup.vehicle_code()).alias(lookup.name)
            for lookup in self.lookups
        )
        joined_df = gold.select(
            "id",
            struct("*").alias("vehicle"),
            chassis_origin().alias("origin"),
            *join_keys,
        )
        existing_columns = gold.columns
        label_exprs = {f"{prefix}origem_chassi": "origin"}
        for lookup in self.lookups:
            label_col = f"{lookup.name}_label"
            joined_df = summary_join(
                joined_df,
                self.labels.toDF(lookup.name, label_col),
                [lookup.name],
                size=self.size,
            )
            for index, name in enumerate(lookup.labels):
                fallback_expr = (
                    f"vehicle.{name}" if name in existing_columns else "NULL"
                )
                label_exprs[f"{prefix}{name}"] = (
                    f"IF({label_col} IS NULL, {fallback_expr}, {label_col}[{index}])"
                )
        select_exprs = {
            name: f"vehicle.`{name}`" for name in existing_columns
        } | label_exprs
        return joined_df.selectExpr(
            *(f"{expr} AS `{name}`" for name, expr in select_exprs.items())
        )
