"""Spark session defaults and library-specific configuration."""

import tempfile
from collections.abc import Callable, Mapping
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession

# Maximum row count for broadcasting a computed DataFrame. Above it, joins shuffle and split skewed keys.
BROADCAST_ROWS_KEY = "spark.billstrata.broadcastRows"
# Maximum total file size, in bytes, for broadcasting a lookup table without counting its rows first.
BROADCAST_BYTES_KEY = "spark.billstrata.broadcastBytes"

_SETTING_DEFAULTS = {BROADCAST_ROWS_KEY: 250_000, BROADCAST_BYTES_KEY: 4 * 1024 * 1024}

_SESSION_DEFAULTS = {
    # Whole-stage codegen over all invoice columns yields a method so large that the JIT compiles it late or, above
    # 8000 bytes, never. These two settings fall back to per-operator codegen for wide rows and keep narrow stages fused.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Let Spark clean up unreferenced checkpoints, which matters for streams that run for months.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes 60-column projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("billstrata").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, None) or _SETTING_DEFAULTS[name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the SQL config of `spark` plus `overrides`, so other jobs are unaffected."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    library_conf = {name: str(get_setting(spark, name)) for name in _SETTING_DEFAULTS}
    for name, value in {**inherited_conf, **library_conf, **overrides}.items():
        session.conf.set(name, value)
    return session


def cache_per_spark_context(
    build: Callable[[], tuple[Column, ...]],
) -> Callable[[], tuple[Column, ...]]:
    """Memoize a wide projection for the lifetime of the SparkContext, since building it takes hundreds of JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to all executors.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="billstrata-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
