"""Upserts with stable surrogate ids into a wide table.

An upsert is planned on a narrow projection and then applied to full rows:

1. `plan_upsert` shuffles keys and versions once. That shuffle selects the best candidate per key, compares it with
   the target row, checks the target for duplicate keys and computes all metrics. Candidates are partially
   aggregated before the shuffle, so hot keys do not cause skew.
2. `apply_upsert` fetches full rows, by their unique source id, only for the candidates to be written, and rewrites
   only the files that contain an updated row. Each new file covers a short time range, so later corrections to
   recent rows do not rewrite older files. Each written row is shuffled once, to its output partition; large upserts
   shuffle rows in compressed columnar blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from math import ceil, sqrt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from billstrata.errors import LoadAborted
from billstrata.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)
from billstrata.operators.constraints import (
    raise_on_violation,
    conform_to_schema,
    first_violation,
)
from billstrata.operators.joins import (
    IdSet,
    fits_broadcast,
    hint_join_by_size,
    bloom_prefilter,
)
from billstrata.operators.latest import first_per_key
from billstrata.operators.ordered import add_row_numbers, range_partition_id
from billstrata.operators.packed import packed_join
from billstrata.session import get_shuffle_partitions
from billstrata.sources.schemas import Field
from billstrata.sources.table import FILE_TAG, Snapshot, Table

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Data files store each key's period in this column for Parquet row group pruning. It is not in the table schema.
_KEY_PERIOD = "_key_period"
# Writing n rows produces sqrt(n / 100) files: more files slow down reads, and larger files make updates costlier.
_SINGLE_FILE_ROW_THRESHOLD = 100
# A task holds its file's row ids in memory, so a large write may produce more files than there are shuffle partitions.
_MAX_ROWS_PER_FILE = 500_000


def update_always(offered: Column, stored: Column) -> Column:
    """Always update the target row, even if the source version is equal or older."""
    return lit(True)


def if_changed(offered: Column, stored: Column) -> Column:
    """Update the target row if any version column differs, using a null-safe comparison."""
    return ~offered.eqNullSafe(stored)


def if_newer(offered: Column, stored: Column) -> Column:
    """Update the target row only if the source version is higher."""
    return offered > stored


@dataclass(frozen=True)
class UpsertRule:
    """How source rows are matched to target rows and when they update them. All names are target table columns.

    `source_id` is the column that holds the source's unique `id`. `version` includes it and is used as the input to
    `replaces`, as the tiebreaker between candidates of equal rank, and as the order in which new ids are assigned.
    `fallbacks` maps version columns to the SQL expressions to use where other writers of the table left them null.

    Written rows are range-partitioned into files by `file_order`. `period` is the position and length of a substring
    of the key that correlates with that order, such as a month. All rules for a table must use the same `period`.
    """

    key: str
    source_id: str
    version: tuple[str, ...]
    replaces: Callable[[Column, Column], Column]
    ignore_case: bool = False
    fallbacks: Mapping[str, str] = field(default_factory=dict)
    file_order: str | None = None
    period: tuple[int, int] = (1, 0)

    def match_key(self) -> Column:
        return upper(self.key) if self.ignore_case else col(self.key)


@dataclass(frozen=True)
class LoadMetrics:
    """Row counts for a load. Candidates dropped by deduplication count as neither selected nor rejected."""

    source_rows: int = 0
    selected_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    rejected_rows: int = 0

    @property
    def written_rows(self) -> int:
        return self.inserted_rows + self.updated_rows


@dataclass(frozen=True)
class UpsertSource:
    """A `source` DataFrame, with the `columns` that map it to the target and the constant `stamp` columns to add.

    The `eligible` rows are deduplicated per key by highest `rank`, then highest version. `rejected` only affects
    the rejected row count. By default, all rows are eligible and have the same rank.

    The source is read several times, so it must be deterministic, as file scans are. If it has a `FILE_TAG` column,
    later reads scan only the files that contain a row to be written. Set `repeats` if it may contain duplicate rows.

    `suspect` must be true for every eligible row whose `columns` violate a constraint. Other rows can skip validation.
    """

    source: DataFrame
    columns: Sequence[Column | str]
    stamp: Sequence[Column] = ()
    rank: Column = field(default_factory=lambda: lit(0))
    eligible: Column = field(default_factory=lambda: lit(True))
    rejected: Column = field(default_factory=lambda: lit(False))
    repeats: bool = False
    suspect: Column = field(default_factory=lambda: lit(True))


@dataclass(frozen=True)
class UpsertPlan:
    """A planned upsert. `changes` is checkpointed and has one narrow row per row to be written or deleted.

    Each row has the selected candidate's `version`, `file_order` and `source_tag`, and the target row's `id`,
    `stored_tag` and `retained` columns. The tags identify the source and target files that contain the two rows.
    """

    base: Snapshot
    offers: UpsertSource
    rule: UpsertRule
    changes: DataFrame
    counters: LoadMetrics
    withdrawn_rows: int
    last_id: int

    @cached_property
    def source_ids(self) -> IdSet:
        """The source ids of the rows to be written."""
        ids_df = self.changes.filter("version IS NOT NULL").select(
            f"version.{self.rule.source_id}"
        )
        return IdSet.of(ids_df, self.counters.written_rows)

    @cached_property
    def leaving_ids(self) -> IdSet:
        """The ids of the target rows to be updated or deleted."""
        ids_df = self.changes.select("id").filter("id IS NOT NULL")
        return IdSet.of(ids_df, self.counters.updated_rows + self.withdrawn_rows)


def _project_candidates(
    upsert_source: UpsertSource, rule: UpsertRule, columns: Sequence[str] = ()
) -> DataFrame:
    """Project the source to the columns needed for planning. Ineligible rows get a null key and are only counted."""
    file_tag = (
        col(FILE_TAG)
        if FILE_TAG in upsert_source.source.columns
        else lit(None).cast("long")
    )
    selection_cols = (
        upsert_source.rank.alias("_rank"),
        upsert_source.eligible.alias("_eligible"),
        upsert_source.rejected.alias("_rejected"),
    )
    is_eligible = col("_eligible")
    version = struct(*rule.version).alias("version")
    file_order = col(rule.file_order or rule.source_id).alias("file_order")
    return upsert_source.source.select(
        *upsert_source.columns, *selection_cols, file_tag.alias(FILE_TAG)
    ).select(
        when(is_eligible, rule.match_key()).alias("key"),
        when(
            is_eligible, struct("_rank", version, FILE_TAG, file_order, *columns)
        ).alias("offer"),
        lit(1).alias("offered_rows"),
        col("_rejected").cast("int").alias("rejected_rows"),
    )


def _best_candidate_aggs() -> list[Column]:
    return [
        F.max("offer").alias("offer"),
        *(F.sum(name).alias(name) for name in ("offered_rows", "rejected_rows")),
    ]


def _resolve_actions(
    offered: DataFrame,
    stored: DataFrame,
    rule: UpsertRule,
    columns: Sequence[Column | str],
) -> DataFrame:
    coalesced_cols = {
        name: coalesce(name, expr(fallback)).alias(name)
        for name, fallback in rule.fallbacks.items()
    }
    version = struct(*(coalesced_cols.get(name, name) for name in rule.version)).alias(
        "version"
    )
    target_df = stored.select(
        rule.match_key().alias("key"), struct("id", version, *columns).alias("stored")
    )
    action = (
        when(isnull("offer"), None)
        .when(isnull("stored"), INSERTED)
        .when(rule.replaces(col("offer.version"), col("stored.version")), UPDATED)
        .otherwise(KEPT)
    )
    return (
        offered.unionByName(target_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            *_best_candidate_aggs(),
            any_value("stored", True).alias("stored"),
            count("stored").alias("stored_rows"),
        )
        .withColumn("action", action)
    )


def compare_with_target(
    upsert_source: UpsertSource,
    stored: DataFrame,
    rule: UpsertRule,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per source or target key with its upsert `action`, which is null if the key has no candidate.

    The structs `offer` (the best candidate) and `stored` (the target row) hold each side's `version` and `columns`.
    """
    return _resolve_actions(
        _project_candidates(upsert_source, rule, columns), stored, rule, columns
    ).filter("key IS NOT NULL")


def read_target_rows_for_keys(
    base: Snapshot, rule: UpsertRule, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the file-tagged target rows that match `keys_df`, and a checkpoint of `keys_df`.

    The `key` column must hold distinct match keys. The scan prunes row groups from other periods, and non-matching
    rows are filtered out before any shuffle.
    """
    keys_df, metrics = checkpoint_with_metrics(
        keys_df, size=count("*"), periods=collect_set(col("key").substr(*rule.period))
    )
    target_df = replace(
        base, schema=StructType([*base.schema, StructField(_KEY_PERIOD, StringType())])
    ).read_tagged()
    target_df = target_df.filter(
        isnull(_KEY_PERIOD) | col(_KEY_PERIOD).isin(metrics["periods"])
    )
    lookup_df = keys_df.select(col("key").alias("_wanted"))
    prefiltered_df = bloom_prefilter(
        target_df, [rule.match_key()], lookup_df, metrics["size"]
    )
    return (
        prefiltered_df.join(
            hint_join_by_size(lookup_df, metrics["size"]),
            rule.match_key() == col("_wanted"),
            "left_semi",
        ),
        keys_df,
    )


def plan_upsert(
    base: Snapshot,
    upsert_source: UpsertSource,
    rule: UpsertRule,
    incremental: bool = False,
    withdraw: DataFrame | None = None,
) -> UpsertPlan:
    """Compute the changes and metrics of an upsert without writing to the table.

    An updated row keeps its id and its values in any columns that the source does not supply.

    An `incremental` upsert, regardless of size, reads only the target rows that match a source key, so it checks
    only those keys for duplicates.

    `withdraw` is a single-column DataFrame of distinct match keys that must include all candidate keys. Only the
    target rows with those keys are read, and any that have no eligible source row are deleted.
    """
    candidates_df = _project_candidates(upsert_source, rule)
    is_delete = lit(False)
    if withdraw is not None:
        target_df, _ = read_target_rows_for_keys(base, rule, withdraw.toDF("key"))
        is_delete = isnull("offer") & isnotnull("stored")
    elif incremental and base.files:
        target_df, candidates_df = read_target_rows_for_keys(
            base, rule, candidates_df.groupBy("key").agg(*_best_candidate_aggs())
        )
    else:
        target_df = base.read_tagged()

    supplied_cols = {
        "id",
        *upsert_source.source.select(
            *upsert_source.columns, *upsert_source.stamp
        ).columns,
    }
    retained_cols = [name for name in base.schema.names if name not in supplied_cols]
    action = col("action")
    is_change = action.isin(INSERTED, UPDATED) | is_delete
    actions_df, observation = observe_metrics(
        _resolve_actions(
            candidates_df,
            target_df,
            rule,
            [FILE_TAG, struct(*retained_cols).alias("retained")],
        ),
        source_rows=F.sum("offered_rows"),
        selected_rows=count(action),
        inserted_rows=count_if(action == INSERTED),
        updated_rows=count_if(action == UPDATED),
        rejected_rows=F.sum("rejected_rows"),
        withdrawn_rows=count_if(is_delete),
        repeated_key=F.min(when(col("stored_rows") > 1, col("key"))),
        highest_id=F.max("stored.id"),
    )
    change_cols = ("offer.version", "offer.file_order", "stored.id", "stored.retained")
    tag_cols = (f"offer.{FILE_TAG} AS source_tag", f"stored.{FILE_TAG} AS stored_tag")
    changes_df = checkpoint(
        actions_df.filter(is_change).selectExpr(*change_cols, *tag_cols)
    )

    metrics = observation.get
    if metrics["repeated_key"] is not None:
        raise LoadAborted(
            "duplicate",
            f"{rule.key} {metrics['repeated_key']!r} is stored more than once",
        )
    counters = LoadMetrics(
        *(metrics[counter.name] or 0 for counter in fields(LoadMetrics))
    )
    is_full_scan = withdraw is None and not incremental
    last_id = (
        base.properties.get("last_id", metrics["highest_id"] or 0)
        if is_full_scan
        else base.last_id()
    )
    return UpsertPlan(
        base,
        upsert_source,
        rule,
        changes_df,
        counters,
        metrics["withdrawn_rows"],
        last_id,
    )


def apply_upsert(
    table: Table,
    plan: UpsertPlan,
    check: bool = True,
    properties: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Write a planned upsert and commit it atomically. Create the table if it is missing, even with no rows to write.

    With `check`, raise `LoadAborted` if a written row lacks a required value or exceeds a declared column width.
    Small upserts are validated during the write, and large ones before any full row is shuffled or written.
    """
    base, counters = plan.base, plan.counters
    if not counters.written_rows and not plan.withdrawn_rows:
        return table.commit(base, properties=properties)

    target_tags, source_tags = _get_affected_file_tags(plan.changes)
    unchecked_fields = [
        field
        for field in table.spec.fields
        if check and field.name in base.schema.names
    ]
    if unchecked_fields and not fits_broadcast(plan.changes, counters.written_rows):
        to_validate_df = _select_rows_to_write(plan, source_tags, plan.offers.suspect)
        source_fields = [
            field for field in unchecked_fields if field.name in to_validate_df.columns
        ]
        if violation := to_validate_df.agg(
            F.max(first_violation(source_fields))
        ).collect()[0][0]:
            raise_on_violation(
                max(violation, _find_target_violation(plan, unchecked_fields) or ""),
                table.spec.name,
            )
        unchecked_fields = [
            field for field in unchecked_fields if field not in source_fields
        ]

    output_df = written_rows(plan, source_tags)
    affected_files = base.tagged(target_tags)
    if affected_files:
        output_df = output_df.unionByName(
            plan.leaving_ids.outside(base.read(affected_files)),
            allowMissingColumns=True,
        )

    output_df, observation = observe_metrics(
        output_df.withColumn(
            "_violation", when(col("_written"), first_violation(unchecked_fields))
        ),
        written=count("_written"),
        violation=F.max("_violation"),
    )
    period = plan.rule.match_key().substr(*plan.rule.period)
    staged_files = table.stage(
        conform_to_schema(output_df, base.schema).withColumn(_KEY_PERIOD, period)
    )
    metrics = observation.get
    raise_on_violation(metrics["violation"], table.spec.name)
    if metrics["written"] != counters.written_rows:
        raise LoadAborted(
            "duplicate",
            f"{table.spec.name}: several source rows share one {plan.rule.source_id}",
        )
    commit_properties = {
        **(properties or {}),
        "last_id": plan.last_id + counters.inserted_rows,
    }
    return table.commit(
        base, add=staged_files, drop=affected_files, properties=commit_properties
    )


def _find_target_violation(
    plan: UpsertPlan, declared_fields: Sequence[Field]
) -> str | None:
    """Return the maximum constraint violation in the written rows' non-source (retained and stamp) columns, if any."""
    df = plan.changes.filter("version IS NOT NULL").select(
        "retained.*", *plan.offers.stamp
    )
    return df.agg(
        F.max(
            first_violation(
                field for field in declared_fields if field.name in df.columns
            )
        )
    ).collect()[0][0]


def assign_surrogate_ids(plan: UpsertPlan) -> DataFrame:
    """Return the planned inserts with sequential ids in version order, starting after the table's last id."""
    inserts_df = plan.changes.filter("id IS NULL")
    order_cols = [f"version.{name}" for name in plan.rule.version]
    return add_row_numbers(
        inserts_df, order_cols, "id", plan.last_id + 1, plan.counters.inserted_rows
    )


def _get_affected_file_tags(changes_df: DataFrame) -> tuple[list[int], list[int]]:
    """Return the tags of the target files to rewrite and of the source files that contain rows to write."""
    tags = (
        changes_df.selectExpr("stack(2, true, stored_tag, false, source_tag)")
        .dropna()
        .distinct()
        .collect()
    )
    return [tag for is_target, tag in tags if is_target], [
        tag for is_target, tag in tags if not is_target
    ]


def _filter_source_by_files(plan: UpsertPlan, source_tags: Sequence[int]) -> DataFrame:
    source_df = plan.offers.source
    return (
        source_df.filter(f"{FILE_TAG} IN ({', '.join(map(str, source_tags))})")
        if source_tags
        else source_df
    )


def _select_rows_to_write(
    plan: UpsertPlan, source_tags: Sequence[int], condition: Column | bool = True
) -> DataFrame:
    """Return the source-supplied columns of the rows to be written that satisfy `condition`."""
    eligible_df = _filter_source_by_files(plan, source_tags).filter(
        lit(condition) & plan.offers.eligible
    )
    return plan.source_ids.inside(eligible_df).select(*plan.offers.columns)


def written_rows(plan: UpsertPlan, source_tags: Sequence[int] = ()) -> DataFrame:
    """Return the full rows to insert or update, with their ids and a `_written` flag, in one partition per file."""
    rule = plan.rule
    row_count = plan.counters.written_rows
    changes_df = plan.changes.filter("id IS NOT NULL AND version IS NOT NULL")
    if plan.counters.inserted_rows:
        changes_df = changes_df.unionByName(assign_surrogate_ids(plan))
    num_files = min(
        get_shuffle_partitions(changes_df.sparkSession),
        ceil(sqrt(row_count / _SINGLE_FILE_ROW_THRESHOLD)) or 1,
    )
    num_files = max(num_files, ceil(row_count / _MAX_ROWS_PER_FILE))
    # Range bounds are sampled from the narrow side. The source id lets a skewed value span several files.
    source_id = col(f"version.{rule.source_id}")
    # Add the stamp columns on the narrow side too, so the generated code for the wide rows is the same in every run.
    target_struct = struct(
        "id", "retained.*", *plan.offers.stamp, lit(True).alias("_written")
    ).alias("_target")

    if fits_broadcast(changes_df, row_count):
        ranged_df = changes_df.repartitionByRange(num_files, "file_order", source_id)
        lookup_df = ranged_df.select(
            source_id.alias("id"), spark_partition_id().alias("_range"), target_struct
        )
        joined_df = (
            _filter_source_by_files(plan, source_tags)
            .join(broadcast(lookup_df), "id")
            .repartitionById(num_files, "_range")
        )
        key_cols = ["_range", "id"]
        columns = plan.offers.columns
    elif num_files == 1:
        selected_df = _select_rows_to_write(plan, source_tags)
        lookup_df = changes_df.select(source_id.alias(rule.source_id), target_struct)
        key_cols = [rule.source_id]
        columns = selected_df.columns
        joined_df = selected_df.join(lookup_df.hint("shuffle_hash"), key_cols).coalesce(
            1
        )
    else:
        # Each side computes its range partition id independently, so the join runs in the write task without a sort.
        order_cols = {"_order": col("file_order"), "_source": source_id}
        sort_keys_df = (
            plan.changes.filter("version IS NOT NULL")
            .withColumns(order_cols)
            .select(*order_cols)
        )
        partition_id = range_partition_id(sort_keys_df, row_count, num_files)
        selected_df = _select_rows_to_write(plan, source_tags)

        def with_range_id(df: DataFrame, range_cols: Mapping[str, Column]) -> DataFrame:
            return df.withColumns(range_cols).withColumn("_range", partition_id)

        lookup_df = with_range_id(changes_df, order_cols).select(
            "_range", source_id.alias(rule.source_id), target_struct
        )
        source_order_cols = {
            "_order": col(rule.file_order or rule.source_id),
            "_source": col(rule.source_id),
        }
        ranged_df = with_range_id(selected_df, source_order_cols).drop(
            *source_order_cols
        )
        joined_df = packed_join(
            ranged_df,
            lookup_df,
            rule.source_id,
            "_range",
            num_files,
            once=plan.offers.repeats,
        )
        return joined_df.select(*selected_df.columns, "_target.*")
    if plan.offers.repeats:
        joined_df = first_per_key(joined_df, key_cols, key_cols[-1:])
    return joined_df.select(*columns, "_target.*")


def with_upsert_actions(df: DataFrame, plan: UpsertPlan | None) -> DataFrame:
    """Add the `action` that a committed plan applied to each table row. Without a plan, every action is `KEPT`."""
    if plan is None:
        return df.withColumn("action", lit(KEPT))
    action = (
        when(col("_replaced"), UPDATED)
        .when(col("id") > plan.last_id, INSERTED)
        .otherwise(KEPT)
    )
    return (
        plan.leaving_ids.flag(df, "_replaced")
        .withColumn("action", action)
        .drop("_replaced")
    )
