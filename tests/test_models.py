"""Model tests: holdout accuracy, data leakage, and behaviour on edge-case or empty input."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparison import rows_of, run_sql
from tests.samples import read_landing_tables, write_landing_tables
from tillmart.crosscheck import expected_sql
from tillmart.frames import create_small_df
from tillmart.plans.models import queries
from tillmart.plans.models.delivery_time import predict_delivery_days
from tillmart.plans.models.learning import publish_predictions
from tillmart.plans.models.recommendations import recommend
from tillmart.plans.models.repurchase import (
    evaluate_churn,
    evaluate_value,
    predict_churn,
    predict_value,
)
from tillmart.plans.silver.queries import get_silver_tables

PERSON_ID_COLUMN = "customer_unique_id"


def table(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(expected_sql(name), data_dir)
    return pd.DataFrame(rows, columns=[column for column, _ in columns])


def result(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def split_orders(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split valid orders into a training set (up to the cutoff) and a holdout set (after it)."""
    orders = table("order_terms", data_dir).query("is_valid")
    is_holdout = orders.purchase_date > orders.as_of_date - timedelta(days=180)
    return orders[~is_holdout], orders[is_holdout]


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_churn(spark, data_dir, large_dir):
    people, (train, holdout) = result(
        queries.churn_model, spark, data_dir
    ), split_orders(data_dir)
    assert sorted(people[PERSON_ID_COLUMN]) == sorted(train.person.dropna().unique())
    assert people.churned.equals(~people[PERSON_ID_COLUMN].isin(holdout.person))
    assert people.churn_probability.between(0, 1).all()
    if data_dir == large_dir:
        ranks = people.churn_probability.rank()
        churned = people.churned
        assert (ranks[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum() >= 0.85
        assert ((people.churn_probability - churned) ** 2).mean() < 0.75 * churned.var(
            ddof=0
        )


def test_customer_value(spark, data_dir, large_dir):
    predictions, (train, holdout) = queries.customer_value_model(
        spark, data_dir
    ), split_orders(data_dir)
    people = predictions.toArrow().to_pandas().set_index(PERSON_ID_COLUMN)
    assert sorted(people.index) == sorted(train.person.dropna().unique())
    assert (
        people.actual_value
        == holdout.groupby("person").paid.sum().reindex(people.index, fill_value=0)
    ).all()
    assert people.predicted_value.between(0, 1e9).all()
    if data_dir == large_dir:
        actual = people.actual_value.astype(float)
        top_quintile_share = (
            actual[people.predicted_value.nlargest(len(people) // 5).index].sum()
            / actual.sum()
        )
        ratio = people.predicted_value.sum() / actual.sum()
        assert top_quintile_share >= 0.7 and 0.8 <= ratio <= 1.25
        expected = {
            "people": len(people),
            "top_fifth_share": top_quintile_share,
            "predicted_over_actual": ratio,
        }
        assert evaluate_value(predictions) == pytest.approx(expected)


def test_outlier_payment_does_not_inflate_predicted_value(spark, medium_dir, tmp_path):
    tables, (train, _) = read_landing_tables(medium_dir), split_orders(medium_dir)
    tables["order_payments"].append(
        (train.dropna(subset="person").order_id.min(), "99", None, None, "999999999")
    )
    metrics = evaluate_value(
        queries.customer_value_model(spark, write_landing_tables(tmp_path, **tables))
    )
    assert 0.8 <= metrics["predicted_over_actual"] <= 1.25


def test_delivery_days(spark, data_dir, large_dir):
    orders, (train, holdout) = result(
        queries.delivery_days_model, spark, data_dir
    ), split_orders(data_dir)
    assert sorted(zip(orders.order_id, orders.actual_days.fillna(0.5))) == sorted(
        zip(holdout.order_id, holdout.delivery_days.fillna(0.5))
    )
    assert (np.isfinite(orders.predicted_days) & (orders.predicted_days >= 0)).all()
    if data_dir == large_dir:
        delivered = orders.query("actual_days >= 0")
        median = train.query("delivery_days >= 0").delivery_days.median()
        mae = (delivered.predicted_days - delivered.actual_days).abs().mean()
        assert mae <= 0.85 * (delivered.actual_days - median).abs().mean()


def test_recommendations(spark, data_dir, large_dir):
    recs = result(queries.category_recommendations, spark, data_dir).sort_values(
        [PERSON_ID_COLUMN, "sort_position"]
    )
    lines = table("line_terms", data_dir).dropna(subset="category")
    history, holdout = (
        orders.merge(lines).groupby("person").category.agg(set)
        for orders in split_orders(data_dir)
    )
    popular = list(
        history.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    recs_by_person = recs.groupby(PERSON_ID_COLUMN).agg(list).to_dict("index")
    baseline_hits = 0
    for person, purchased in history.items():
        candidates, bought_later = [
            name for name in popular if name not in purchased
        ], holdout.get(person, set())
        person_recs = recs_by_person.pop(person, dict.fromkeys(recs.columns, []))
        assert person_recs["sort_position"] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len(set(person_recs["category"]) & set(candidates)) == len(
            person_recs["category"]
        )
        assert person_recs["score"] == sorted(person_recs["score"], reverse=True)
        assert person_recs["bought_later"] == [
            name in bought_later for name in person_recs["category"]
        ]
        baseline_hits += len(bought_later.intersection(candidates[:5]))
    assert not recs_by_person
    if data_dir == large_dir:
        assert recs.bought_later.sum() > 1.25 * baseline_hits


@pytest.mark.parametrize("max_cells", [10_000, 50], ids=["one-block", "three-blocks"])
def test_recommendation_scores_match_brute_force(spark, max_cells):
    rng = random.Random(1)
    units = {
        f"u{n}": {
            name: rng.randrange(1, 4) for name in rng.sample("abcdefghijkl", n % 12 + 1)
        }
        for n in range(40)
    }
    buyers = {
        name: {person for person in units if name in units[person]}
        for name in "abcdefghijkl"
    }

    def score(basket: dict, candidate: str) -> float:
        shares = [
            count * len(buyers[name] & buyers[candidate]) / len(buyers[name])
            for name, count in basket.items()
        ]
        return sum(shares) / sum(basket.values())

    rows = [
        (person, name, count)
        for person, basket in units.items()
        for name, count in basket.items()
    ]
    history = create_small_df(
        spark, rows, f"{PERSON_ID_COLUMN} string, category string, units bigint"
    )
    recs = rows_of(recommend(history, 3, max_cells))
    for person, basket in units.items():
        top_scores = sorted(
            (score(basket, name) for name in buyers if name not in basket), reverse=True
        )[:3]
        actual = [row for row in recs if row[0] == person]
        assert (
            [row[3] for row in actual]
            == pytest.approx(top_scores)
            == [score(basket, row[2]) for row in actual]
        )


def test_clusters(spark, data_dir, large_dir):
    snapshot = (
        table("rfm_snapshot_without_keys", data_dir)
        .set_index("customer_id")
        .sort_index()
    )
    clusters = (
        result(queries.rfm_clusters, spark, data_dir)
        .set_index("customer_id")
        .sort_index()
    )
    assert clusters.segment_name.equals(snapshot.segment_name)

    features = snapshot[["recency_days", "frequency_orders", "monetary_value"]]
    log_features = np.log1p(features.astype(float).fillna(0).clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert np.allclose(
        distances[np.arange(len(points)), clusters.cluster_id - 1], clusters.distance
    )
    assert (distances.min(axis=1) >= clusters.distance - 1e-9).mean() >= 0.97
    if data_dir == large_dir:
        assert (clusters.distance**2).sum() <= 0.3 * (points**2).to_numpy().sum()


def test_identical_customers_form_one_cluster(spark, tmp_path):
    orders = [(name, name, None, "2018-01-01") for name in "abc"]
    data_dir = write_landing_tables(
        tmp_path, customers=[(name,) for name in "abc"], orders=orders
    )
    assert (
        rows_of(queries.rfm_clusters(spark, data_dir).select("cluster_id", "distance"))
        == [(1, 0.0)] * 3
    )


PREDICTIONS = {
    queries.churn_model: [PERSON_ID_COLUMN, "churn_probability"],
    queries.customer_value_model: [PERSON_ID_COLUMN, "predicted_value"],
    queries.delivery_days_model: ["order_id", "predicted_days"],
    queries.category_recommendations: [PERSON_ID_COLUMN, "category", "score"],
}


@pytest.fixture(scope="module")
def other_future_dir(medium_dir, tmp_path_factory) -> str:
    """Write the sample tables with the same training data but different holdout outcomes and return the directory."""
    tables = read_landing_tables(medium_dir)
    snapshot_date: date = table("rfm_as_of", medium_dir).as_of_date[0]
    holdout_order_ids = set(split_orders(medium_dir)[1].order_id)
    customer_ids = [row[0] for row in tables["customers"][:300]]

    def is_holdout(timestamp) -> bool:
        return (
            str(snapshot_date - timedelta(days=179))
            <= (timestamp or "").strip()
            < "2100"
        )

    line_by_order = {row[0]: row for row in tables["order_items"]}
    is_unique = (
        pd.Series([row[0] for row in tables["orders"] + tables["order_reviews"]])
        .value_counts()
        .eq(1)
    )
    tables["orders"] = [
        (
            (*row[:6], None, row[7])
            if is_holdout(row[6]) and is_unique.get(row[0])
            else row
        )
        for row in tables["orders"]
    ]
    tables["orders"] += [
        (f"new{n}", customer, None, str(snapshot_date))
        for n, customer in enumerate(customer_ids)
    ]
    tables["order_items"] += [
        (f"new{n}", *line[1:]) for n, line in zip(range(300), line_by_order.values())
    ]
    tables["order_payments"] = [
        row for row in tables["order_payments"] if row[0] not in holdout_order_ids
    ]
    tables["order_reviews"] = [
        row
        for row in tables["order_reviews"]
        if not (is_holdout(row[6]) and is_unique.get(row[0]))
    ]
    return write_landing_tables(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.mark.parametrize("query", PREDICTIONS)
def test_holdout_data_does_not_leak_into_predictions(
    spark, medium_dir, other_future_dir, query
):
    *keys, prediction_col = PREDICTIONS[query]
    original, altered = (
        result(query, spark, data_dir).set_index(keys)
        for data_dir in (medium_dir, other_future_dir)
    )
    altered = altered.loc[original.index]
    assert np.allclose(original[prediction_col], altered[prediction_col], rtol=1e-6)
    assert not original.drop(columns=prediction_col).equals(
        altered.drop(columns=prediction_col)
    )


def test_forecast_scores_all_customers_and_stores_quality_metrics(
    spark, layer, small_dir
):
    predictions = predict_churn(get_silver_tables(spark, small_dir), holdout_days=0)
    forecast = publish_predictions(predictions, evaluate_churn, "churn", layer)
    assert (
        forecast.count()
        == len(table("rfm_by_person", small_dir))
        == layer.notes()["churn quality"]["people"]
    )


def read_model_quality(predictions, layer) -> dict:
    publish_predictions(predictions, lambda _: {}, "model", layer)
    return layer.notes()["model quality"]


def test_models_train_on_eleven_months_of_history(spark, layer, large_dir, tmp_path):
    tables = read_landing_tables(large_dir)
    tables["orders"] = [
        row for row in tables["orders"] if "2018-02-01" <= (row[3] or "") < "2019"
    ]
    silver = get_silver_tables(
        spark, write_landing_tables(tmp_path / "landed", **tables)
    )
    churn_predictions = predict_churn(silver)
    value_metrics = evaluate_value(predict_value(silver))
    assert read_model_quality(churn_predictions, layer)["training_days"] < 90
    assert evaluate_churn(churn_predictions)["roc_area"] > 0.7
    assert (
        value_metrics["top_fifth_share"] > 0.5
        and 0.5 < value_metrics["predicted_over_actual"] < 2
    )


@pytest.mark.parametrize(
    "predict", [predict_churn, predict_value, predict_delivery_days]
)
def test_thirty_training_examples_yield_non_constant_predictions(
    spark, layer, tmp_path, predict
):
    def make_order(number: int, person: int, day: int) -> tuple:
        placed, arrived = (
            str(date(2017, 1, 1) + timedelta(days))
            for days in (day, day + 3 + person % 7)
        )
        return (
            f"o{number}-{person}",
            f"c{person}",
            None,
            placed,
            None,
            None,
            arrived if number == 0 else None,
            arrived,
        )

    orders = [make_order(0, person, 5 * person) for person in range(30)]
    orders += [
        make_order(number, person, 330 * number + 100 + person)
        for number in (1, 2)
        for person in range(18, 30)
    ]
    customers = [(f"c{person}", f"u{person}") for person in range(30)]
    payments = [(row[0], "1", None, None, "10") for row in orders]
    landing_dir = write_landing_tables(
        tmp_path / "landed", customers=customers, orders=orders, order_payments=payments
    )
    metrics = read_model_quality(predict(get_silver_tables(spark, landing_dir)), layer)
    assert metrics["examples"] == 30 and "not_learned" not in metrics
    assert len({round(row[-1], 9) for row in rows_of(layer.read("model"))}) > 5


def test_single_class_training_data_is_reported(spark, layer, tmp_path):
    orders = [("o1", "c", None, "2017-01-01"), ("o2", "c", None, "2018-12-31")]
    silver = get_silver_tables(
        spark,
        write_landing_tables(
            tmp_path / "landed", customers=[("c", "u")], orders=orders
        ),
    )
    assert (
        read_model_quality(predict_churn(silver), layer)["not_learned"]
        == "all examples have the same outcome"
    )


@pytest.mark.parametrize("query", [*PREDICTIONS, queries.rfm_clusters])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
