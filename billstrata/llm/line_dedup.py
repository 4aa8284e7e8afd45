"""Line-level deduplication across a corpus, by exact match or bounded edit distance.

Near duplicates are found with a deletion-neighbourhood join (Mor and Fraenkel 1982; Bocek, Hunt and Stiller 2007).
Two lines are within k edits if and only if deleting up to k characters from each yields the same *variant*, with
their combined deletions in at most k *gaps* (deletion positions). Uses only built-in Spark expressions.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    forall,
    inline,
    inline_outer,
    least,
    left,
    levenshtein,
    lit,
    octet_length,
    overlay,
    posexplode_outer,
    replace,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from billstrata.llm.columns import document_key, bind_once, join_findings
from billstrata.operators.checkpoints import checkpoint, checkpoint_with_metrics
from billstrata.operators.joins import (
    filter_by_keys,
    prevent_broadcast,
    inner_summary_join,
    hint_join_by_size,
    bloom_prefilter,
)
from billstrata.session import get_shuffle_partitions

_TRIM_CHARS = " \t\r"


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Remove the lines reported by `repeated_lines` from each document's `text`.

    Adds `n_lines` (the original line count) and `n_exact_repeats` and `n_near_repeats` (the lines removed). No rows
    are dropped: a text whose lines are all removed becomes empty, and a null text stays null with zero lines.
    """
    duplicates_by_doc = repeated_lines(docs, max_edits, min_near_chars).groupBy("doc")
    removals = duplicates_by_doc.agg(
        collect_set("line_no").alias("lines"), count_if(~col("exact")).alias("near")
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            line_numbers = array_except(
                sequence(lit(0), size(lines) - 1), removal["lines"]
            )
            return array_join(
                transform(line_numbers, lambda line_no: lines[line_no]), "\n"
            )

        newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
        counts = {
            "n_lines": newline_count + 1,
            "n_exact_repeats": array_size(removal["lines"]) - removal["near"],
            "n_near_repeats": removal["near"],
        }
        text = when(removal.isNull(), col("text")).otherwise(
            bind_once(split("text", "\n"), join_remaining_lines)
        )
        return {
            "text": text,
            **{
                name: coalesce(value, lit(0)).cast("long")
                for name, value in counts.items()
            },
        }

    return join_findings(docs, removals, build_output_columns)


def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Return `doc`, the zero-based `line_no` and an `exact` flag for each line that duplicates an earlier line.

    Text is split on line feeds. Lines of any length are compared in full, after trimming spaces, tabs and carriage
    returns; blank lines are ignored. Two lines are duplicates if they are equal, or if both have at least
    `min_near_chars` characters and their Levenshtein distance is at most `max_edits`. The earlier line may itself be
    a duplicate. A line of n characters has about n ** max_edits variants, so keep `max_edits` small.

    Lines are ordered by `doc_id` (nulls last), then by line number. Different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and all get the same result.
    """
    if not 0 <= max_edits < min_near_chars:
        raise ValueError("max_edits must be at least 0 and less than min_near_chars")
    texts = docs.select(document_key(), "text")
    line = col("line")
    # Use an outer explode: with an inner one, Catalyst infers a filter that splits every text a second time.
    exploded = texts.select(
        "doc", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )
    lines = exploded.withColumn("line", _trim_line(line)).select(
        struct("doc", "line_no").alias("place"),
        when(line != "", struct(xxhash64(line), xxhash64(lit(1), line))).alias(
            "digest"
        ),
        bind_once(
            F.length(line),
            lambda length: _segment_keys(line, length, max_edits, min_near_chars),
        ).alias("segments"),
    )
    distinct_lines = checkpoint(
        lines.groupBy("digest").agg(
            F.min("place").alias("first"),
            count("*").alias("uses"),
            first("segments").alias("segments"),
        )
    )
    duplicate_digests = distinct_lines.filter("uses > 1 AND digest IS NOT NULL").select(
        "digest", "first"
    )
    occurrences = inner_summary_join(
        checkpoint(lines.drop("segments")).dropna(subset="digest"),
        duplicate_digests,
        ["digest"],
        "place",
    )
    exact_duplicates = occurrences.filter("place > first").select(
        "place.*", lit(True).alias("exact")
    )
    if max_edits == 0:
        return exact_duplicates
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(distinct_lines, texts), max_edits
    )
    return exact_duplicates.unionByName(
        near_duplicates.select("place.*", lit(False).alias("exact"))
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _segment_keys(
    line: Column, length: Column, max_edits: int, min_chars: int
) -> Column:
    """Build blocking keys such that lines within `max_edits` share at least one (Li, Deng, Wang and Feng 2011).

    k edits leave at least one of the shorter line's k + 1 segments intact, at a bounded shift in the longer line.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        boundaries = [
            (shorter_length * index / (max_edits + 1)).cast("int")
            for index in range(max_edits + 2)
        ]
        for index in range(max_edits + 1):
            segments_after = max_edits - index
            for shift in range(
                max(-index, length_diff - segments_after),
                min(index, length_diff + segments_after) + 1,
            ):
                segment = substring(
                    line,
                    boundaries[index] + shift + 1,
                    boundaries[index + 1] - boundaries[index],
                )
                keys.append(xxhash64(shorter_length, lit(index), segment))
    return when(
        (length >= min_chars) & lit(max_edits > 0), array_distinct(array(*keys))
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs more than once."""
    return filter_by_keys(
        df, df.groupBy(key).count().filter("count > 1").select(key), "place"
    )


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the first `place` and text of each distinct `line` with a shared segment key. No other line can match."""
    segments = distinct_lines.select(
        col("first").alias("place"), explode("segments").alias("segment")
    )
    candidates_by_doc = (
        _filter_shared_keys(segments, "segment")
        .groupBy("place.doc")
        .agg(collect_set("place.line_no").alias("numbers"))
    )
    candidates_by_doc, metrics = checkpoint_with_metrics(
        candidates_by_doc, lines=F.sum(size("numbers"))
    )

    def extract_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), _trim_line(lines[line_no]).alias("line")
            ),
        )

    candidate_count = metrics["lines"] or 0
    candidate_docs = bloom_prefilter(
        texts, ["doc"], candidates_by_doc.select("doc"), candidate_count
    ).join(hint_join_by_size(candidates_by_doc, candidate_count), "doc")
    lines = candidate_docs.select(
        "doc", inline_outer(bind_once(split("text", "\n"), extract_candidates))
    )
    # Each line expands to hundreds of variants, so repartition this small dataset instead of letting Spark coalesce it.
    candidate_lines = lines.select(struct("doc", "line_no").alias("place"), "line")
    return checkpoint(
        candidate_lines.distinct().repartition(
            get_shuffle_partitions(texts.sparkSession), "place"
        )
    )


def _find_near_duplicate_lines(candidate_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each candidate line that is within `max_edits` of an earlier one.

    Only the earliest line per join key is kept, so each line gets one candidate pair per key, not a whole bucket.
    """
    variants = checkpoint(
        _filter_shared_keys(
            _generate_deletion_variants(candidate_lines, max_edits), "variant"
        )
    )
    keyed_variants = variants.select("place", "gaps", inline(_join_keys(max_edits)))
    earliest_per_key = keyed_variants.groupBy(col("offers").alias("seeks")).agg(
        F.min(struct("place", "gaps")).alias("match")
    )
    candidate_pairs = (
        inner_summary_join(keyed_variants, earliest_per_key, ["seeks"], "place")
        .filter("match.place < place")
        .groupBy("place", col("match.place").alias("earlier"))
        .agg(
            F.min(
                struct(
                    size("gaps").alias("deleted"),
                    concat("gaps", "match.gaps").alias("gaps"),
                )
            ).alias("at")
        )
    )
    line_pairs = candidate_pairs.join(prevent_broadcast(candidate_lines), "place").join(
        prevent_broadcast(candidate_lines.toDF("earlier", "other")), "earlier"
    )
    return (
        line_pairs.filter(_is_within_edit_distance(max_edits))
        .select("place")
        .distinct()
    )


def _is_within_edit_distance(max_edits: int) -> Column:
    """Verify that `line` and `other` are within `max_edits`. Outside the gaps, an equality check is sufficient."""
    prefix_length = array_min("at.gaps")
    suffix_length = F.length("line") - col("at.deleted") - array_max("at.gaps")
    middles = (
        substring(
            name, prefix_length + 1, F.length(name) - prefix_length - suffix_length
        )
        for name in ("line", "other")
    )
    ends_match = (left("line", prefix_length) == left("other", prefix_length)) & (
        right("line", suffix_length) == right("other", suffix_length)
    )
    return (
        (F.length("other") >= prefix_length + suffix_length)
        & ends_match
        & (levenshtein(*middles, max_edits) >= 0)
    )


def _join_keys(max_edits: int) -> Column:
    """Build a variant's index (`offers`) and lookup (`seeks`) join keys, which only match lines within `max_edits`.

    Lines that reach the same variant by a and b deletions are within k edits if they share a + b - k gaps.
    """

    def build_keys(deletions: int) -> list[Column]:
        return [
            struct(
                xxhash64(
                    "variant", lit(deletions), lit(other_deletions), *shared_gaps
                ).alias("offers"),
                xxhash64(
                    "variant", lit(other_deletions), lit(deletions), *shared_gaps
                ).alias("seeks"),
            )
            for other_deletions in range(0 if deletions else 1, max_edits + 1)
            for shared_gaps in combinations(
                [col("gaps")[i] for i in range(deletions)],
                max(0, deletions + other_deletions - max_edits),
            )
        ]

    return coalesce(
        *(
            when(size("gaps") == deletions, array(*build_keys(deletions)))
            for deletions in range(max_edits + 1)
        )
    )


def _generate_deletion_variants(
    candidate_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Generate every variant with up to `max_edits` deletions, as a `variant` hash and its `gaps` (offsets into it)."""
    line = col("line")
    base_lines = candidate_lines.withColumn("gaps", array().cast("array<int>"))
    original_hash = _xor_hashes(
        transform(
            _split_into_blocks(line, 0),
            lambda block: xxhash64(block["start"], block["chars"]),
        )
    )
    variant_dfs = [base_lines.select("place", "gaps", original_hash.alias("variant"))]
    for _ in range(max_edits):
        variants = _hash_single_deletions(base_lines).filter(
            forall("gaps", lambda gap: gap <= col("gap"))
        )
        variants = variants.withColumn("gaps", array_append("gaps", col("gap")))
        variant_dfs.append(variants.select("place", "gaps", "variant"))
        base_lines = variants.select(
            "place", "gaps", _delete_char_at(line, col("gap")).alias("line")
        )
    return reduce(DataFrame.unionByName, variant_dfs)


def _hash_single_deletions(base_lines: DataFrame) -> DataFrame:
    """Return one row per character of `line`: its offset as `gap`, and the hash of the line without it as `variant`.

    A string's hash is the XOR of its block hashes. A deletion leaves earlier blocks unchanged and shifts later blocks
    by one character, so each variant only rehashes one short block instead of the whole line.
    """

    def add_other_blocks_hash(blocks: Column) -> Column:
        unshifted_hashes = transform(
            blocks,
            lambda block: xxhash64(
                block["start"], left(block["chars"], block["width"])
            ),
        )
        shifted_hashes = transform(
            blocks,
            lambda block: xxhash64(block["start"], substr(block["chars"], lit(2))),
        )

        def xor_other_blocks(hashes: Column, index: Column) -> Column:
            return _xor_hashes(
                concat(
                    F.slice(hashes[0], 1, index),
                    F.slice(hashes[1], index + 2, size(blocks)),
                )
            )

        return bind_once(
            array(unshifted_hashes, shifted_hashes),
            lambda hashes: transform(
                blocks,
                lambda block, index: block.withField(
                    "rest", xor_other_blocks(hashes, index)
                ),
            ),
        )

    blocks = base_lines.select(
        "*",
        inline_outer(
            bind_once(_split_into_blocks(col("line"), 1), add_other_blocks_hash)
        ),
    )
    offsets = blocks.withColumn(
        "offset", explode(sequence(lit(0), least("width", F.length("chars")) - 1))
    )
    edited_block_hash = xxhash64("start", _delete_char_at(col("chars"), col("offset")))
    gap = col("start") + col("offset")
    return offsets.select(
        *base_lines.columns,
        gap.alias("gap"),
        edited_block_hash.bitwiseXOR(col("rest")).alias("variant")
    )


def _split_into_blocks(line: Column, deletions: int) -> Column:
    """Split the line at the block boundaries of a string `deletions` characters shorter, with that much overlap."""

    def build_blocks(length: Column) -> Column:
        width = sqrt(length).cast("int") + 16
        return transform(
            sequence(lit(0), length, width),
            lambda start: struct(
                start.alias("start"),
                width.alias("width"),
                substring(line, start + 1, width + deletions).alias("chars"),
            ),
        )

    return bind_once(F.length(line) - deletions, build_blocks)


def _delete_char_at(chars: Column, offset: Column) -> Column:
    return overlay(chars, lit(""), offset + 1, 1)


def _xor_hashes(hashes: Column) -> Column:
    return aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))
