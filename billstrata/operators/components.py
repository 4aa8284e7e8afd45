"""Connected components of records that are linked, directly or transitively, by shared values."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from billstrata.operators.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    checkpoint_to_parquet,
)
from billstrata.operators.joins import prevent_broadcast, summary_join

# A checkpoint inherits the size estimate of its joins, which is the product of both sides. The estimate's digit count
# triples per iteration, so after about a dozen the planner would stall unless the edges were written to Parquet.
_ITERATIONS_PER_CHECKPOINT = 6


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node of its component. The roots themselves are omitted.

    `edges` has the columns `node` and `neighbour`, where `node` is the larger. In each iteration, every node picks its
    smallest neighbour as its parent, points to its grandparent, and reassigns its other edges to its parent.
    Path lengths therefore halve per iteration, and the number of edges never grows.
    """
    edges = checkpoint(edges.distinct())
    node = col("node")
    neighbour = col("neighbour")
    parent = col("parent")
    for iteration in count(1):
        parents, parent_count = checkpoint_with_count(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        joined = summary_join(edges, parents, ["node"], "neighbour", parent_count)
        joined = summary_join(
            joined,
            parents.toDF("neighbour", "above"),
            ["neighbour"],
            "node",
            parent_count,
        )

        src = when(neighbour == parent, node).otherwise(parent)
        dst = coalesce("above", neighbour)
        updated = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("neighbour"),
            ((src != node) | (dst != neighbour)).alias("moved"),
        )
        deduplicated = (
            updated.filter(node != neighbour)
            .groupBy("node", "neighbour")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = checkpoint_with_metrics(deduplicated, moved=count_if("moved"))
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges.toDF("node", "root")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            edges = checkpoint_to_parquet(edges)


def cluster_by_shared_values(
    df: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Return one row per distinct member with `cluster`, the smallest member of its component, and `cluster_size`.

    Members that share a non-null value are connected. Each is linked only to the smallest member with that value, so
    a value shared by n members produces n - 1 edges rather than one per pair.
    """
    member_values = checkpoint(
        df.select(
            col(member_col).alias("node"), col(value_col).alias("value")
        ).distinct()
    )
    shared_values = (
        member_values.filter(col("value").isNotNull())
        .groupBy("value")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    edges = (
        summary_join(member_values.dropna(), shared_values, ["value"], "node")
        .filter("node > neighbour")
        .drop("value")
    )
    roots = find_connected_components(edges)

    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = summary_join(roots, sizes, ["root"], "node").unionByName(
        sizes.withColumn("node", col("root"))
    )
    return (
        member_values.select("node")
        .distinct()
        .join(prevent_broadcast(clustered), "node", "left")
        .select(
            col("node").alias(member_col),
            coalesce("root", "node").alias("cluster"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
