"""Tests for the models on holdout data, against simple baselines, and on insufficient or degenerate training data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from billstrata import Warehouse
from billstrata.models.amount import invoice_amount_model
from billstrata.models.dealers import dealer_match_suggestions, suggest_stores
from billstrata.models.demand import model_demand_forecast
from billstrata.models.linear import FeatureSpec
from billstrata.models.rebilling import rebilling_risk_model
from billstrata.operators.similarity import fuzzy_match_names
from billstrata.sources.schemas import DEALERS, GOLD, SILVER
from tests.brute_force import code, is_valid_identifier, read_table_rows
from tests.builders import (
    index_by,
    make_chassis_number,
    make_silver_row,
    make_gold_row,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def test_score_expression_matches_feature_dot_product(spark):
    features = FeatureSpec(codes=("a", "b"), numbers=("x",), buckets=16)
    weights = Vectors.dense([(-1.5) ** index * 1e-5 for index in range(17)])
    df = spark.sql(
        "VALUES ('p', true, 2), ('q', NULL, -1), (NULL, false, 0) AS t(a, b, x)"
    )
    for vector, score in (
        features.assemble(df).select("features", features.score(weights, 3.0)).collect()
    ):
        assert score == pytest.approx(vector.dot(weights) + 3, abs=1e-12)


def test_amount_model_outperforms_material_median_baseline(spark, sample):
    training, holdout = defaultdict(list), {}
    invoices = read_table_rows(
        sample, SILVER, "id", "material", "issuance_date", "total_amount"
    )
    for row_id, material, issuance_date, amount in invoices:
        if issuance_date < date(2025, 1, 1) and amount and amount > 0:
            training[material].append(float(amount))
        else:
            holdout[row_id] = (material, float(amount or 0))
    global_median = statistics.median(
        amount for amounts in training.values() for amount in amounts
    )
    medians = {
        material: statistics.median(amounts)
        for material, amounts in training.items()
        if material
    }

    def median_relative_error(predicted):
        return statistics.median(
            abs(predicted[n] / amount - 1)
            for n, (_, amount) in holdout.items()
            if amount > 0
        )

    predicted = index_by(invoice_amount_model(spark, sample), "id", "predicted_amount")
    assert predicted.keys() == holdout.keys()
    assert all(0 < amount < math.inf for amount in predicted.values())
    assert median_relative_error(predicted) < 0.5 * median_relative_error(
        {
            n: medians.get(material, global_median)
            for n, (material, _) in holdout.items()
        }
    )


def test_amount_model_fits_division_priced_far_from_median(spark, tmp_path):
    sales = [("AB", 100)] * 9 + [("CD", 30)] * 4
    silver_rows = [
        make_silver_row(row_id, division=division, total_amount=Decimal(price))
        for row_id, (division, price) in enumerate(sales)
    ]
    data_dir = write_tables(
        tmp_path,
        {SILVER: [*silver_rows, make_silver_row(99, division="CD", total_amount=None)]},
    )
    assert index_by(
        invoice_amount_model(spark, data_dir), "id", "predicted_amount"
    ) == {99: pytest.approx(30, rel=0.02)}


def test_amount_model_ignores_outliers_and_does_not_leak_target(spark, tmp_path):
    amounts = {"AB": [100, 100, 100, 1000], "CD": [80, 80, 8]}
    training_rows = [
        {"division": division, "total_amount": Decimal(amount)}
        for division, values in amounts.items()
        for amount in values
    ]
    scoring_rows = [
        {"division": "ab ", "total_amount": None},
        {"division": "CD", "total_amount": Decimal(-1)},
        {
            "division": "CD",
            "total_amount": Decimal(7777),
            "issuance_date": date(9999, 1, 1),
        },
    ]
    silver_rows = [
        make_silver_row(row_id, material="M", **overrides)
        for row_id, overrides in enumerate(scoring_rows + training_rows)
    ]
    silver_rows.append(make_silver_row(99, material="unseen", total_amount=None))
    predicted = index_by(
        invoice_amount_model(spark, write_tables(tmp_path, {SILVER: silver_rows})),
        "id",
        "predicted_amount",
    )
    assert 80 < predicted.pop(99) < 100
    assert predicted == pytest.approx({0: 100, 1: 80, 2: 80}, rel=0.01)


def test_amount_is_null_and_risk_is_one_half_without_training_data(spark, tmp_path):
    start_date = date(2024, 10, 1)
    gap_days = {1: 0, 2: 1, 3: 90, 4: 91}
    silver_rows = [
        make_silver_row(row_id, issuance_date=start_date, total_amount=None)
        for row_id in gap_days
    ]
    silver_rows += [
        row
        | {
            "id": row["id"] + 10,
            "chassis_serial_number": make_chassis_number(row["id"], "l"),
        }
        | {"issuance_date": start_date + timedelta(gap)}
        for row, gap in zip(silver_rows, gap_days.values())
    ]
    silver_rows += [
        make_silver_row(20, issuance_date=date(2025, 1, 1)),
        {**silver_rows[0], "id": 21, "chassis_serial_number": "0" * 17},
    ]
    data_dir = write_tables(tmp_path, {SILVER: silver_rows})

    assert set(
        index_by(
            invoice_amount_model(spark, data_dir), "id", "predicted_amount"
        ).values()
    ) == {None}
    labels = dict.fromkeys([1, 4, 11, 12, 13, 14], False) | {2: True, 3: True, 20: None}
    scored = index_by(rebilling_risk_model(spark, data_dir), "id", "rebilled", "risk")
    assert scored == {row_id: (label, 0.5) for row_id, label in labels.items()}


def test_risk_is_valid_probability_with_single_class_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            SILVER: [
                make_silver_row(1),
                make_silver_row(2, issuance_date=date(2024, 10, 1), division="new"),
            ]
        },
    )
    assert index_by(rebilling_risk_model(spark, data_dir), "id", "risk") == {2: 0.0}


def test_rebilled_invoices_score_higher(spark, sample):
    rows = read_table_rows(
        sample, SILVER, "id", "chassis_serial_number", "issuance_date"
    )
    rows = [
        (row_id, code(chassis), issuance_date)
        for row_id, chassis, issuance_date in rows
        if is_valid_identifier(code(chassis), 17)
    ]
    dates_by_chassis = defaultdict(set)
    for _, chassis, issuance_date in rows:
        dates_by_chassis[chassis].add(issuance_date)
    expected = {
        row_id: (
            any(
                1 <= (day - issuance_date).days <= 90
                for day in dates_by_chassis[chassis]
            )
            if issuance_date.year == 2024
            else None
        )
        for row_id, chassis, issuance_date in rows
        if issuance_date >= date(2024, 10, 1)
    }
    scored = index_by(rebilling_risk_model(spark, sample), "id", "rebilled", "risk")
    assert {row_id: label for row_id, (label, _) in scored.items()} == expected

    negative_scores = sorted(risk for label, risk in scored.values() if label is False)
    positive_scores = [risk for label, risk in scored.values() if label]
    auc = statistics.mean(
        (bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk))
        / 2
        / len(negative_scores)
        for risk in positive_scores
    )
    assert auc > 0.75


def test_forecast_outperforms_prior_year_average_baseline(spark, sample):
    sales = [
        (code(material), day)
        for material, day in read_table_rows(sample, GOLD, "material", "issuance_date")
    ]
    history = Counter(
        material for material, day in sales if material and day < date(2024, 7, 1)
    )
    actual = Counter((material, day.replace(day=1)) for material, day in sales)
    forecast_keys = [
        (material, date(2024, month, 1))
        for material in sorted(history)
        for month in (7, 8, 9)
    ]

    forecast = sorted(model_demand_forecast(spark, sample).collect())
    assert [row[:3] for row in forecast] == [
        (*forecast_key, actual[forecast_key]) for forecast_key in forecast_keys
    ]
    baseline_error = sum(
        abs(history[forecast_key[0]] / 12 - actual[forecast_key])
        for forecast_key in forecast_keys
    )
    assert (
        sum(abs(row.forecast_vehicles - row.actual_vehicles) for row in forecast)
        < 0.85 * baseline_error
    )


def test_forecast_extrapolates_linear_trend_and_ignores_data_after_cutoff(
    spark, tmp_path
):
    months = [4, 5, 5, 6, 6, 6] + [7] * 20
    gold_rows = [
        make_gold_row(n, material=" m"[n % 2 :], issuance_date=date(2024, month, 9))
        for n, month in enumerate(months)
    ]
    gold_rows += [
        make_gold_row(50, material="new", issuance_date=date(2024, 7, 1)),
        make_gold_row(51, material=" "),
    ]
    forecast = sorted(
        model_demand_forecast(
            spark, write_tables(tmp_path, {GOLD: gold_rows})
        ).collect()
    )
    assert [(row.material, row.actual_vehicles) for row in forecast] == [
        ("M", 20),
        ("M", 0),
        ("M", 0),
    ]
    assert [row.forecast_vehicles for row in forecast] == pytest.approx([4, 5, 6])


def test_fuzzy_matching_finds_same_pairs_as_brute_force(spark, as_if_large):
    rng = random.Random(5)
    vocabulary = [
        "AUTOS",
        "AUTOZ",
        "AUTO",
        "NORTE",
        "NORTES",
        "ORTEN",
        "SUL",
        "SOL",
        "MOTORES",
        "MOTROES",
        "VALE",
    ]
    entries, names = (
        sorted(
            {
                " ".join(["REDE", *rng.sample(words, rng.randint(1, 3))])
                for _ in range(40)
            }
        )
        for words in (vocabulary[::2], vocabulary)
    )
    doc_freq = Counter(word for entry in entries for word in entry.split())

    def deletion_variants(word):
        return {
            word,
            *(word[:i] + word[i + 1 :] for i in range(len(word)) if len(word) >= 5),
        }

    def score(name, entry):
        weights = {
            word: math.log1p(len(entries) / doc_freq[word]) for word in entry.split()
        }
        matched_words = {
            word
            for word in weights
            for other in name.split()
            if deletion_variants(word) & deletion_variants(other)
        }
        return sum(
            weights[word] * (1 if word in name.split() else 0.85)
            for word in matched_words
        ) / sum(weights.values())

    names_df = spark.createDataFrame(pa.table({"text": [*names, None, "", "--"]}))
    reference_df = spark.createDataFrame(
        pa.table({"text": [*entries, None, entries[0]]})
    )
    actual = {
        (row.name, row.entry): row.score
        for row in fuzzy_match_names(names_df, reference_df, 0.7).collect()
    }
    expected = {
        (name, entry): score(name, entry)
        for name in names
        for entry in entries
        if score(name, entry) >= 0.7
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_name_based_suggestions_agree_with_dealer_code_mapping(spark, sample):
    stores_by_code = defaultdict(set)
    for sap_code, name in read_table_rows(
        sample, DEALERS, "sap_code", "store_name_crm"
    ):
        if sap_code and code(name):
            stores_by_code[f"{sap_code:010d}"[:10]].add(code(name))
    mapped_codes = {
        code(party_code)
        for (party_code,) in read_table_rows(sample, GOLD, "ship_to_party_code")
    } & stores_by_code.keys()

    warehouse = Warehouse(spark, sample)
    suggestions_df = suggest_stores(warehouse.read(GOLD), warehouse.read(DEALERS))
    suggested_stores = index_by(suggestions_df, "ship_to_party_code", "store_name_crm")
    correct_count = sum(
        code(suggested_stores.get(party_code)) in stores_by_code[party_code]
        for party_code in mapped_codes
    )
    assert correct_count > 0.95 * len(mapped_codes)
    assert correct_count > 0.99 * len(mapped_codes & suggested_stores.keys())


def test_suggests_stores_only_for_unmapped_ship_to_parties_with_similar_names(
    spark, tmp_path
):
    stores = [
        (1, "Closed Store", "Aurora São João", "Aurora"),
        (2, "Opened Store", " Aurora São João", "Aurora"),
        (3, "Opened Store", "Aurora Campinas", "Aurora"),
        (4, "Opened Store", None, None),
    ]
    ship_to_parties = [
        ("A", "AURORA VEICULOS SAO JOAO LTDA."),
        ("A", None),
        ("B", "Aurora-Campnias S/A"),
        ("C", "AURORA RECIFE"),
        ("0000000001", "AURORA CAMPINAS"),
        ("CBYDBR08", "AURORA CAMPINAS"),
    ]
    gold_rows = [
        make_gold_row(row_id, ship_to_party_code=party_code, ship_to_party_name=name)
        for row_id, (party_code, name) in enumerate(ship_to_parties)
    ]
    suggestions_df = dealer_match_suggestions(
        spark, write_tables(tmp_path, {GOLD: gold_rows, DEALERS: stores})
    )
    assert index_by(suggestions_df, "ship_to_party_code", "sap_code", "vehicles") == {
        "A": (2, 2),
        "B": (3, 1),
    }
