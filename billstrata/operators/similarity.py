"""Fuzzy matching of free-text names against catalogue entries, tolerant of typos.

An entry's score is the IDF-weighted fraction of its tokens found in the name. Extra tokens in the name, such as a
legal form, are not penalised. Candidate generation avoids a cross join without missing any match:

* Tokens within one edit of each other share a variant with at most one character deleted, which is the join key.
* Each entry is indexed by just enough of its rarest tokens that a name with none of them cannot reach the
  threshold (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Common tokens generate no candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    log1p,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    translate,
    upper,
    when,
)

from billstrata.operators.checkpoints import checkpoint, checkpoint_with_count
from billstrata.operators.joins import (
    uniform_salted_join,
    fits_broadcast,
    prevent_broadcast,
    summary_join,
)

# Accented Portuguese uppercase letters and their ASCII equivalents.
_ACCENTED = "ÁÀÂÃÇÉÊÍÓÔÕÚÜ"
_PLAIN = "AAAACEEIOOOUU"
# Shorter tokens must match exactly, and a fuzzy match contributes only part of the token's weight.
_MIN_FUZZY_WORD_LENGTH = 5
_FUZZY_MATCH_WEIGHT = 0.85


def tokenize_words(text: Column | str) -> Column:
    """Split text into distinct uppercase tokens without accents or punctuation."""
    normalized = translate(regexp_replace(upper(text), r"\p{M}", ""), _ACCENTED, _PLAIN)
    return array_distinct(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0))


def _deletion_variants(token_col: str) -> Column:
    deletions = f"transform(sequence(1, length({token_col})), at -> overlay({token_col} PLACING '' FROM at FOR 1))"
    is_fuzzy = length(token_col) >= _MIN_FUZZY_WORD_LENGTH
    return when(is_fuzzy, array_union(array(token_col), expr(deletions))).otherwise(
        array(token_col)
    )


def _compute_token_weights(entries: DataFrame) -> DataFrame:
    """Return the normalised IDF weight (`share`) per `entry` and `word`, and its ascending running total (`rest`)."""
    entries, entry_count = checkpoint_with_count(entries.dropna().distinct())
    tokens = entries.withColumn("word", explode(tokenize_words("entry")))
    weights = tokens.groupBy("word").agg(
        log1p(entry_count / count("*")).alias("weight")
    )
    entry_window = Window.partitionBy("entry")
    total = F.sum("weight").over(entry_window)
    cumulative = F.sum("weight").over(entry_window.orderBy("weight", "word"))
    return summary_join(tokens, weights, ["word"], "entry").select(
        "entry",
        "word",
        (col("weight") / total).alias("share"),
        (cumulative / total).alias("rest"),
    )


def _match_tokens(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per `name` and matching catalogue `word`, with a `credit` that is lower for fuzzy matches."""
    name_tokens = names.withColumn("written", explode(tokenize_words("name")))
    vocabulary_matches = (
        name_tokens.select("written")
        .distinct()
        .withColumn("variant", explode(_deletion_variants("written")))
        .join(
            prevent_broadcast(
                vocabulary.withColumn("variant", explode(_deletion_variants("word")))
            ),
            "variant",
        )
        .groupBy("written")
        .agg(collect_set("word").alias("words"))
    )
    credit = when(col("written") == col("word"), 1.0).otherwise(_FUZZY_MATCH_WEIGHT)
    return (
        summary_join(name_tokens, vocabulary_matches, ["written"], "name")
        .withColumn("word", explode("words"))
        .groupBy("name", "word")
        .agg(F.max(credit).alias("credit"))
    )


def fuzzy_match_names(
    names: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Return each `name` and `entry` pair whose `score` (0 to 1) meets the threshold. Inputs have one string column."""
    catalogue, token_count = checkpoint_with_count(
        _compute_token_weights(entries.toDF("entry"))
    )
    token_matches = checkpoint(
        _match_tokens(
            names.toDF("name").distinct(), catalogue.select("word").distinct()
        )
    )

    entry_tokens = collect_list(struct("word", "share")).over(
        Window.partitionBy("entry")
    )
    prefix_index = catalogue.withColumn("parts", sort_array(entry_tokens)).filter(
        col("rest") >= threshold - 1e-9
    )
    credits = map_from_entries(
        collect_list(struct("word", "credit")).over(Window.partitionBy("name"))
    )
    token_score = "part.share * coalesce(try_element_at(credits, part.word), 0)"
    score = expr(f"aggregate(parts, 0D, (sum, part) -> sum + {token_score})")
    token_matches = token_matches.withColumn("credits", credits)
    if fits_broadcast(prefix_index, token_count):
        candidates = token_matches.join(broadcast(prefix_index), "word")
    else:
        candidates = uniform_salted_join(
            token_matches, prefix_index, ["word"], "name", "inner"
        )
    scored = candidates.select("name", "entry", F.round(score, 6).alias("score"))
    return scored.filter(col("score") >= threshold).distinct()
