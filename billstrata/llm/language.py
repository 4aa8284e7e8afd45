"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs on hashed byte n-grams of the full text. Each within-family classifier is
trained on only two languages, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    row_number,
    when,
    xxhash64,
)

from billstrata.llm.batches import map_chunks, broadcast_object
from billstrata.llm.columns import expand_struct

UNDETERMINED = "und"
# ISO 639-1 codes of easily confused languages. Any other label is treated as a single-language family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS, _LONGEST_GRAM = 14, 4
_NUM_FEATURES = 1 << _FEATURE_BITS
# The model is broadcast, and this many classifiers take 128 MB. N languages need at least N - 1 classifiers.
_MAX_CLASSIFIERS = 2048
# Slope of the logistic function that maps a margin to a confidence: a margin of 1 gives 0.98.
_CONFIDENCE_SLOPE = 4.0
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one linear SVM per pair of classes in `options`, in `itertools.combinations` order."""

    options: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each row, and a confidence based on its minimum margin.

        Ties are broken by the largest minimum margin, then by class order.
        """
        votes, min_margins = np.zeros((2, len(self.options), len(features)))
        min_margins += np.inf
        for (pos_idx, neg_idx), margin in zip(
            combinations(range(len(self.options)), 2), self.weights @ features.T
        ):
            for class_idx, signed_margin in ((pos_idx, margin), (neg_idx, -margin)):
                votes[class_idx] += signed_margin > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], signed_margin
                )
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE * min_margins / 2)) / 2
        best_idx = (votes + confidence / 2).argmax(axis=0)
        return (
            np.array(self.options, object)[best_idx],
            confidence[best_idx, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model made up of a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text. Null texts are labelled undetermined."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            texts.is_valid().to_numpy(zero_copy_only=False) & bool(self.languages)
        )
        for start in range(0, len(valid_indices), 256):
            batch_indices = valid_indices[start : start + 256]
            features = np.stack(
                [
                    _extract_features(text)
                    for text in _to_lowercase_bytes(texts.take(batch_indices))
                ]
            )
            families, scores[batch_indices] = self.families.decide(features)
            for family in set(families):
                family_mask = families == family
                labels[batch_indices[family_mask]], confidence = self.languages[
                    family
                ].decide(features[family_mask])
                scores[batch_indices[family_mask]] *= confidence
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def has_letter() -> Column:
    """Return whether the `text` column contains a letter in any script."""
    return col("text").rlike(r"\p{L}").eqNullSafe(True)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (the product of both stages' confidences), based only on each row's full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    """
    get_model = broadcast_object(docs.sparkSession, model)
    text = when(has_letter(), col("text"))
    return expand_struct(
        docs,
        map_chunks(text, lambda: get_model().predict, "lang_pred string, score double"),
    )


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping unlabelled rows and texts without letters.

    Uses up to `max_examples` distinct texts per language, chosen by smallest hash. For the family classifier, that
    limit is split across the family's languages. Each pairwise classifier is trained in its own task.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.select("lang", "text").filter(
        has_letter() & (col("lang") != UNDETERMINED)
    )
    valid_df = valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    language_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(_MAX_CLASSIFIERS + 2)
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(language_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)

    class_groups = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    if sum(comb(len(classes), 2) for classes in class_groups) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need more than {_MAX_CLASSIFIERS} machines; group them into families"
        )
    assignments = [
        (group_idx, pair_idx, sign, language, ceil(max_examples / len(class_languages)))
        for group_idx, classes in enumerate(class_groups)
        for pair_idx, pair in enumerate(combinations(classes.values(), 2))
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    weights = [
        np.zeros((comb(len(classes), 2), _NUM_FEATURES), np.float32)
        for classes in class_groups
    ]
    if assignments:
        assignments_df = spark.createDataFrame(
            pa.table(list(zip(*assignments)), ["vote", "duel", "sign", "lang", "quota"])
        )
        training_df = (
            _sample_training_examples(valid_df, language_counts, max_examples)
            .join(broadcast(assignments_df), "lang")
            .filter("rank <= quota")
        )
        weights_df = training_df.groupBy("vote", "duel").applyInArrow(
            _fit_pairwise_classifier, "vote long, duel long, weights binary"
        )
        for group_idx, pair_idx, weight_bytes in weights_df.collect():
            weights[group_idx][pair_idx] = np.frombuffer(weight_bytes, np.float32)
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(tuple(classes), matrix)
        for classes, matrix in zip(class_groups, weights)
    )
    return LanguageModel(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def _sample_training_examples(
    valid_df: DataFrame, language_counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample the distinct texts with the smallest `draw` per language, returning `rank` and sparse `features`."""
    # Downsample to about twice the limit before the shuffle so that a large language cannot overload a single task.
    language_count = create_map(
        *(lit(value) for entry in language_counts.items() for value in entry)
    )[col("lang")]
    sampled_df = valid_df.filter(
        col("draw") * language_count <= 2 * max_examples + 20
    ).distinct()
    ranked_df = sampled_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )

    def extract_sparse_features(texts: pa.Array) -> pa.Array:
        vectors = map(_extract_features, _to_lowercase_bytes(texts))
        rows = [
            (np.flatnonzero(vector).astype(np.int32), vector[vector > 0])
            for vector in vectors
        ]
        return pa.array(
            rows,
            pa.struct(
                {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
            ),
        )

    features = map_chunks(
        col("text"),
        lambda: extract_sparse_features,
        "slots array<int>, values array<float>",
    )
    return ranked_df.filter(col("rank") <= max_examples).select(
        "lang", "rank", features.alias("features")
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _extract_features(text: bytes) -> np.ndarray:
    """Return a unit vector of the square roots of the relative frequencies of hashed byte n-grams in the words."""
    data = np.frombuffer((b"  " + text + b" ").translate(_LETTERS_ONLY_TABLE), np.uint8)
    data = data[1:][(data[1:] != 0x20) | (data[:-1] != 0x20)].astype(np.uint32)
    ngrams = [data]
    for length in range(1, _LONGEST_GRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | data[length:])
    buckets = np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=_NUM_FEATURES).astype(np.float32)
        / max(len(buckets), 1)
    )


def _fit_pairwise_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    indices, values = examples["features"].combine_chunks().flatten()
    rows = [
        (row_indices.values.to_numpy(), row_values.values.to_numpy())
        for row_indices, row_values in zip(indices, values)
    ]
    weights = fit_linear_svm(rows, examples["sign"].to_numpy(), _NUM_FEATURES)
    return (
        examples.select(["vote", "duel"])
        .slice(0, 1)
        .append_column("weights", pa.array([weights.tobytes()]))
    )


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float = 10.0,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al. 2008) and return its weights.

    Each row is a sparse vector of (indices, values), and labels are +1 or -1. Class weights are balanced.
    """
    weights = np.zeros(num_features, np.float32)
    alphas = np.zeros(len(rows))
    upper_bounds = (
        cost
        * len(rows)
        / (2 * np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0)))
    )
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row_idx in rng.permutation(len(rows)):
            (indices, values), label = rows[row_idx], labels[row_idx]
            gradient = 1 - label * (weights.take(indices) @ values)
            step = min(
                max(gradient / (values @ values), -alphas[row_idx]),
                upper_bounds[row_idx] - alphas[row_idx],
            )
            if step:
                alphas[row_idx] += step
                weights[indices] += np.float32(step * label) * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights
