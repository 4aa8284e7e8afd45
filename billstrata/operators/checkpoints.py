"""Reliable checkpoints for intermediate results, which are computed once and survive executor loss."""

from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from billstrata.session import get_checkpoint_dir
from billstrata.sources.files import escape_glob


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialise the DataFrame in the shared checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that the optimizer uses actual file sizes instead of its estimate."""
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/rows-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on the DataFrame.

    The metrics are exact only if no shuffle follows: Spark counts a retried task once in the final stage, but
    double-counts it in earlier stages.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    df, observation = observe_metrics(df, **aggregates)
    return checkpoint(df), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    df, metrics = checkpoint_with_metrics(df, size=count("*"))
    return df, metrics["size"]
