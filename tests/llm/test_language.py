"""Test language identification on held-out rows. The small tests use synthetic languages built from syllable lists."""

import random

import numpy as np
import pytest

from billstrata.llm.language import (
    fit_linear_svm,
    identify_languages,
    train_language_model,
)
from billstrata.llm.queries import language_predictions, read_table
from tests.llm.corpus import (
    make_documents_df,
    preserves_input_columns,
    add_conflicting_columns,
)

NORTH = "sk ur en th ik ho ve gr".split()
SOUTH = "la mo ri ca do pe".split()
SYLLABLES = {
    "da": [*NORTH, "øj", "æg"],
    "sv": [*NORTH, "ök", "äl"],
    "no": [*NORTH, "øy", "kj"],
    "es": [*SOUTH, "ño"],
    "pt": [*SOUTH, "ão"],
    "ja": list("のにはをたが"),
}


def generate_sentence(language, seed, num_words=30):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (language, generate_sentence(language, seed))
        for language in SYLLABLES
        for seed in range(150)
    ]
    return make_labelled_df(
        spark,
        [
            *rows,
            *[rows[0]] * 500,
            (None, "no label"),
            ("xx", None),
            ("xx", "123"),
            ("und", "what"),
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_examples=60)


def collect_predictions(docs_df, model):
    return [
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, model).collect()
    ]


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: classifier.options for family, classifier in model.languages.items()
    } == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es", "pt"),
        "only ja": ("ja",),
    }
    held_out_rows = [
        (language, generate_sentence(language, seed))
        for language in SYLLABLES
        for seed in range(1000, 1050)
    ]
    predictions = collect_predictions(make_labelled_df(spark, held_out_rows), model)
    assert sum(
        label == language
        for (label, _), (language, _) in zip(predictions, held_out_rows)
    ) >= 0.98 * len(held_out_rows)
    assert all(0 <= score <= 1 for _, score in predictions)


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_language_model(training.repartition(7), max_examples=60)
    assert np.array_equal(retrained_model.families.weights, model.families.weights)


def test_unseen_script_gets_low_score(spark, model):
    docs_df = make_documents_df(
        spark, [(1, generate_sentence("es", 0)), (2, "это совсем другой язык")]
    )
    (_, known_score), (_, unseen_score) = collect_predictions(docs_df, model)
    assert unseen_score < 0.6 < known_score


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_sentence('sv', 1, 20_000)} {generate_sentence('pt', 1, 200_000).upper()}"
    assert (
        collect_predictions(make_documents_df(spark, [(1, text)]), model)[0][0] == "pt"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "12 ?! 😀"),
        (3, generate_sentence("ja", 1)),
        (3, generate_sentence("ja", 1)),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "score", "lang")
    predictions = collect_predictions(docs_df, model)
    assert predictions[:3] == [("und", 0.0)] * 3 and [
        label for label, _ in predictions[3:]
    ] == ["ja", "ja"]
    assert preserves_input_columns(
        identify_languages(docs_df, model)
    ) and not collect_predictions(make_documents_df(spark, []), model)


def test_handles_empty_and_single_language_training_sets(spark):
    docs_df = make_documents_df(spark, [(1, "anything")])
    assert collect_predictions(
        docs_df, train_language_model(make_labelled_df(spark, []))
    ) == [("und", 0.0)]
    assert collect_predictions(
        docs_df, train_language_model(make_labelled_df(spark, [("es", "hola")]))
    ) == [("es", 1.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="families"):
        train_language_model(
            make_labelled_df(
                spark, [(f"label {number}", "text") for number in range(70)]
            )
        )


def test_svm_finds_maximum_margin():
    feature_indices = np.array([0, 1])
    points = np.array([[2, 0], [4, 1], [0, 1], [1, 5]], np.float32)
    weights = fit_linear_svm(
        [(feature_indices, point) for point in points],
        np.array([1, 1, -1, -1]),
        2,
        tolerance=1e-6,
    )
    assert weights == pytest.approx([0.5, -1], abs=0.01)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = language_predictions(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out_rows = (
        predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    )
    assert len(held_out_rows) > 150 and sum(
        row.lang == row.lang_pred for row in held_out_rows
    ) >= 0.97 * len(held_out_rows)
