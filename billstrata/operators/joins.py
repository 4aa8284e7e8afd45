"""Many-to-one joins that are safe for any data size and skew.

The side with unique keys is broadcast only after a size check. Above the broadcast limit, the join
shuffles, and hot keys are salted to spread their rows over several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from billstrata.operators.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_to_parquet,
)
from billstrata.session import (
    BROADCAST_BYTES_KEY,
    BROADCAST_ROWS_KEY,
    get_setting,
    get_shuffle_partitions,
)
from billstrata.sources.files import FileSystemClient

# Maximum number of values to inline into the query plan as literals.
_MAX_INLINE_VALUES = 1000
# Hot key detection assigns a key one salt per this many sampled rows.
_SAMPLES_PER_SALT = 50
# The target number of rows per salt is the broadcast row limit divided by this.
_SALTS_PER_LIMIT = 16
# Number of salts per key in `uniform_salted_join`.
_UNIFORM_SALT_COUNT = 32
# Minimum size of `bloom_prefilter` in 64-bit words, and the number of keys per word above which it is skipped.
_LEAST_FILTER_WORDS = 1024
_MOST_VALUES_PER_WORD = 64
# The bitmap words of an `IdSet` are small, so this many count as one row against the broadcast limit.
_BLOOM_WORDS_PER_ROW = 8
# Number of bits that the Bloom filter of an `IdSet` sets per id, all in the same word.
_BLOOM_BITS_PER_KEY = 4
# Target ids per word of that filter, if the broadcast limit allows, and the maximum above which it is skipped.
_IDS_PER_SIEVE_WORD = 4
_MOST_IDS_PER_SIEVE_WORD = 16


def fits_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether a narrow DataFrame of `size` rows is within the broadcast limit."""
    return size <= get_setting(df.sparkSession, BROADCAST_ROWS_KEY)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an uncounted join side that grows with the data is never broadcast.

    Spark's own size estimate for a few columns of a wide, well-compressed table can be far too low.
    """
    return df.hint("merge")


def hint_join_by_size(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if a narrow DataFrame of `size` rows fits the limit, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df, size) else prevent_broadcast(df)


def files_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is backed by files whose total size is within the broadcast limit."""
    uris = df.inputFiles()
    max_bytes = get_setting(df.sparkSession, BROADCAST_BYTES_KEY)
    sizes = map(FileSystemClient(df.sparkSession).size, uris)
    return bool(uris) and all(total <= max_bytes for total in accumulate(sizes))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str = "id"
) -> DataFrame:
    """Left join a lookup that has one row per key and is derived only from a stored table.

    The table's file size determines whether to broadcast, so the check needs no Spark job. `salt_by` is a column that
    varies among rows with the same key. For a stream, all micro-batches use a snapshot of the lookup taken now.
    """
    if df.isStreaming:
        lookup = checkpoint_to_parquet(lookup)
    if files_fit_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), "left")
    if df.isStreaming:
        return uniform_salted_join(df, lookup, keys, salt_by, "left")
    return summary_join(df, lookup, keys, salt_by)


def add_membership_flag(
    df: DataFrame,
    value: Column,
    values_df: DataFrame,
    flag_col: str,
    salt_by: str = "id",
) -> DataFrame:
    """Add a boolean `flag_col` for whether `value` is in the single-column `values_df`. Null never matches.

    This combines a semi join and an anti join. A short list is inlined as an IN expression, which avoids both a
    broadcast and a copy of each row. A longer list is joined.
    """
    inline_limit = min(
        _MAX_INLINE_VALUES, get_setting(df.sparkSession, BROADCAST_ROWS_KEY)
    )
    values = values_df.take(inline_limit + 1)
    if len(values) <= inline_limit:
        return df.withColumn(
            flag_col,
            value.isin(sorted({row[0] for row in values} - {None})).eqNullSafe(True),
        )
    # Grouping tells Catalyst that the key is unique, so it can eliminate the join wherever the flag is unused.
    flags = values_df.toDF("_value").groupBy("_value").agg(lit(True).alias(flag_col))
    joined = lookup_join(df.withColumn("_value", value), flags, ["_value"], salt_by)
    return joined.drop("_value").fillna({flag_col: False})


def summary_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: str = "id",
    size: int | None = None,
) -> DataFrame:
    """Left join a computed summary that has one row per key and may grow with the data.

    Unless its row count is passed as `size`, the summary is first checkpointed and counted.
    """
    if size is None:
        summary, size = checkpoint_with_count(summary)
    if fits_broadcast(summary, size):
        return df.join(broadcast(summary), list(keys), "left")
    return salted_join(df, summary, keys, salt_by)


def inner_summary_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: str = "id",
    size: int | None = None,
) -> DataFrame:
    """Inner join variant of `summary_join`. Above the broadcast limit, most unmatched rows are dropped pre-shuffle."""
    if size is None:
        summary, size = checkpoint_with_count(summary)
    candidates = bloom_prefilter(df, keys, summary.select(*keys), size)
    joined = summary_join(
        candidates, summary.withColumn("_matched", lit(True)), keys, salt_by, size
    )
    return joined.filter("_matched").drop("_matched")


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    salt_by: str = "id",
    size: int | None = None,
    keep: bool = True,
) -> DataFrame:
    """Semi join `df` with the distinct keys in `keys_df`, or anti join if `keep` is false."""
    if keep:
        return inner_summary_join(df, keys_df, keys_df.columns, salt_by, size)
    flagged = summary_join(
        df, keys_df.withColumn("_listed", lit(True)), keys_df.columns, salt_by, size
    )
    return flagged.filter(isnull("_listed")).drop("_listed")


def bloom_prefilter(
    df: DataFrame, keys: Sequence[Column | str], keys_df: DataFrame, size: int
) -> DataFrame:
    """Drop most rows whose key is not among the `size` rows of `keys_df`, ahead of a shuffle join.

    The keys are hashed into a bounded Bloom filter. It has no false negatives, and the join removes false positives.
    It is skipped if the keys can be broadcast, would saturate it, or have mismatched types, which hash differently.
    """
    num_words = max(
        get_setting(df.sparkSession, BROADCAST_ROWS_KEY), _LEAST_FILTER_WORDS
    )
    if fits_broadcast(keys_df, size) or size > _MOST_VALUES_PER_WORD * num_words:
        return df
    if [dtype for _, dtype in df.select(*keys).dtypes] != [
        dtype for _, dtype in keys_df.dtypes
    ]:
        return df

    def locate_bit(key_hash: Column) -> tuple[Column, Column]:
        word, bit = _word_and_bit(key_hash)
        return pmod(word, num_words), bit

    word, bit = locate_bit(xxhash64(*keys_df.columns))
    bloom_filter = broadcast(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    )
    word, bit = locate_bit(xxhash64(*keys))
    return df.join(
        bloom_filter,
        (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def _word_and_bit(number: Column) -> tuple[Column, Column]:
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(number, 64).cast("int"))
    return shiftright(number, 6), bit


@dataclass(frozen=True)
class IdSet:
    """An exact set of ids for filtering wide rows by their unique `id` without shuffling them.

    Above the broadcast limit, ids are packed into a bitmap of 64-bit words, which suits sequential ids. Sparse ids can
    need too many words to broadcast, and are then hashed into a Bloom filter (`sieve`) that fits. Each lookup first
    finds the filter's false positives by shuffling only the id column, so it reads the input twice and the input must
    be deterministic. Full rows are shuffled only if the filter or its false positives are also too large to broadcast.
    """

    listed: DataFrame
    holds_row: Column
    sieve: "IdSet | None" = None

    @classmethod
    def of(cls, ids: DataFrame, size: int) -> "IdSet":
        """Build a set from a single-column DataFrame of `size` distinct ids."""
        ids = ids.toDF("id")
        if fits_broadcast(ids, size) or not isinstance(
            ids.schema[0].dataType, IntegralType
        ):
            return cls(
                hint_join_by_size(ids.toDF("_listed"), size),
                col("id") == col("_listed"),
            )
        exact_set, num_words = cls._of_neighbours(ids)
        max_words = _BLOOM_WORDS_PER_ROW * get_setting(
            ids.sparkSession, BROADCAST_ROWS_KEY
        )
        if num_words <= max_words or size > _MOST_IDS_PER_SIEVE_WORD * max_words:
            return exact_set
        return replace(
            exact_set,
            sieve=cls._of_hashes(ids, min(max_words, ceil(size / _IDS_PER_SIEVE_WORD))),
        )

    @classmethod
    def _of_neighbours(cls, ids: DataFrame) -> tuple["IdSet", int]:
        """Build an exact bitmap of the ids and return it with its word count."""
        return cls._of_words(ids, *_word_and_bit(col("id")))

    @classmethod
    def _of_hashes(cls, ids: DataFrame, num_words: int) -> "IdSet":
        """Build a Bloom filter of at most `num_words` words. It matches all the ids and may have false positives."""
        id_hash = when(isnotnull("id"), xxhash64(col("id").cast("long")))
        bits = []
        for _ in range(_BLOOM_BITS_PER_KEY):
            id_hash, bit = _word_and_bit(id_hash)
            bits.append(bit)
        return cls._of_words(
            ids,
            pmod(id_hash, num_words),
            reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        )[0]

    @classmethod
    def _of_words(
        cls, ids: DataFrame, word: Column, mask: Column
    ) -> tuple["IdSet", int]:
        bitmap, num_words = checkpoint_with_count(
            ids.groupBy(word).agg(bit_or(mask)).toDF("_listed", "_bits")
        )
        join_condition = (word == col("_listed")) & (
            mask.bitwiseAND(col("_bits")) == mask
        )
        return (
            cls(
                hint_join_by_size(bitmap, ceil(num_words / _BLOOM_WORDS_PER_ROW)),
                join_condition,
            ),
            num_words,
        )

    def _strangers(self, df: DataFrame) -> "IdSet":
        """Return the false positives: ids in `df` that pass the Bloom filter but are not in the set."""
        candidates = self.sieve.inside(df.select("id"))
        return self._of_neighbours(
            candidates.join(self.listed, self.holds_row, "anti")
        )[0]

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        if self.sieve:
            return self._strangers(df).outside(self.sieve.inside(df))
        return df.join(self.listed, self.holds_row, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        if self.sieve:
            return self.flag(df, "_inside").filter("NOT _inside").drop("_inside")
        return df.join(self.listed, self.holds_row, "anti")

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` for whether the row's id is in the set."""
        if self.sieve:
            flagged = self._strangers(df).flag(
                self.sieve.flag(df, flag_col), "_stranger"
            )
            return flagged.withColumn(flag_col, col(flag_col) & ~col("_stranger")).drop(
                "_stranger"
            )
        joined = df.join(self.listed, self.holds_row, "left")
        return joined.withColumn(flag_col, isnotnull("_listed")).drop(
            *self.listed.columns
        )


def filter_by_ids(df: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Return the rows whose unique `id` is in `ids`, a single-column DataFrame of up to `size` distinct ids."""
    return bloom_prefilter(df, ["id"], ids, size).join(
        hint_join_by_size(ids.toDF("id"), size), "id", "left_semi"
    )


def salted_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], salt_by: str = "id"
) -> DataFrame:
    """Left join with a shuffle, salting each hot key in proportion to its row count.

    Only the summary rows of hot keys are replicated. Hot keys are detected from a sample, which affects partitioning
    but never the result. Sampling reads `df` an extra time, so checkpoint it first if it is expensive to compute.
    """
    hot_keys = broadcast(checkpoint(detect_hot_keys(df, keys)))

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_key_hash", xxhash64(*keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.fillna({"_salts": 1}).drop("_key_hash")

    salted = with_salt_count(df).withColumn("_salt", pmod(F.hash(salt_by), "_salts"))
    replicated = with_salt_count(summary).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(prevent_broadcast(replicated.drop("_salts")), [*keys, "_salt"], "left")
        .drop("_salt")
    )


def uniform_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Shuffle join with all keys salted equally. It needs no sample, so it suits streams, but replicates the lookup."""
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), _UNIFORM_SALT_COUNT))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_UNIFORM_SALT_COUNT - 1)))
    )
    return salted.join(prevent_broadcast(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `_key_hash` and salt count (`_salts`) of each hot key, estimated from a sample.

    The result has at most one row per shuffle partition, since no more keys than that can exceed a partition's share.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(
        get_setting(df.sparkSession, BROADCAST_ROWS_KEY) // _SALTS_PER_LIMIT,
        _SAMPLES_PER_SALT,
    )
    sample = df.select(xxhash64(*keys).alias("_key_hash")).sample(
        _SAMPLES_PER_SALT / rows_per_salt, seed=0
    )
    hot_keys = (
        sample.groupBy("_key_hash").count().filter(col("count") > _SAMPLES_PER_SALT)
    )
    salt_count = least(
        F.ceil(col("count") / _SAMPLES_PER_SALT), lit(4 * num_partitions)
    ).cast("int")
    return (
        hot_keys.orderBy(desc("count"))
        .limit(num_partitions)
        .select("_key_hash", salt_count.alias("_salts"))
    )
