"""Tests for ML model accuracy on the holdout period and for data leakage from that period."""

import itertools
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from storefront.learning import propensity, queries, returns
from storefront.models.catalog import Models
from storefront.specs import load_sql_spec
from tests.helpers import (
    assert_same_rows,
    make_click_json,
    make_click_rows,
    make_raw_df,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def run_sql_spec(data_dir, spec_name):
    return run_sql(data_dir, load_sql_spec(spec_name))


def validate_and_collect(df, data_dir, spec_name):
    """Check the non-prediction columns against the SQL spec and return a pandas DataFrame."""
    arrow_table = df.toArrow()
    columns, expected = run_sql_spec(data_dir, spec_name)
    assert_same_rows(
        [tuple(row.values()) for row in arrow_table.select(columns).to_pylist()],
        expected,
    )
    return arrow_table.to_pandas()


def compute_roc_auc(labels, probabilities):
    assert probabilities.between(0, 1).all()
    num_positives = labels.sum()
    u_statistic = (
        probabilities.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_predicted_revenue_identifies_top_customers(spark, data_dir):
    pdf = validate_and_collect(
        queries.clv_prediction(spark, data_dir), data_dir, "revenue_outcomes"
    )
    pdf = pdf.sort_values(["predicted_revenue", "user_id"], ascending=[False, True])
    total_revenue = pdf.actual_revenue.sum()
    assert pdf.predicted_revenue.between(0, 1e9).all()
    assert pdf.actual_revenue.head(len(pdf) // 5).sum() >= 0.5 * total_revenue
    assert 0.75 * total_revenue <= pdf.predicted_revenue.sum() <= 1.33 * total_revenue


def test_churn_prediction_meets_auc_threshold(spark, data_dir):
    pdf = validate_and_collect(
        queries.churn_prediction(spark, data_dir), data_dir, "churn_outcomes"
    )
    assert compute_roc_auc(pdf.churned, pdf.churn_probability) >= 0.78


@pytest.mark.parametrize(
    "query",
    [queries.churn_prediction, queries.clv_prediction, queries.customer_clusters],
)
def test_models_run_after_query_with_observation(spark, data_root, query):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert query(spark, str(data_root / "sf0.001")).collect()


def test_purchase_propensity_from_first_events_meets_auc_threshold(spark, data_dir):
    result = queries.session_purchase_propensity(spark, data_dir)
    pdf = validate_and_collect(result, data_dir, "session_outcomes")
    assert compute_roc_auc(pdf.purchased, pdf.purchase_probability) >= 0.72


def test_return_risk_meets_auc_threshold(spark, data_dir):
    pdf = validate_and_collect(
        queries.return_risk(spark, data_dir), data_dir, "return_outcomes"
    )
    assert compute_roc_auc(pdf.returned, pdf.return_probability) >= 0.72


def test_forecast_outperforms_trailing_mean_baseline(spark, data_dir):
    pdf = validate_and_collect(
        queries.demand_forecast(spark, data_dir), data_dir, "demand_outcomes"
    )
    errors = pdf[["predicted_units", "baseline_units"]].sub(pdf.actual_units, axis=0)
    forecast_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert (pdf.predicted_units >= 0).all()
    assert forecast_rmse <= 0.9 * baseline_rmse


def test_within_cluster_variance_is_low(spark, data_dir):
    pdf = queries.customer_clusters(spark, data_dir).toPandas()
    rfm = pdf.drop(columns="cluster_id")
    expected = [row[:4] for row in run_sql_spec(data_dir, "customer_rfm")[1]]
    assert_same_rows(list(rfm.itertuples(index=False, name=None)), expected)
    features = np.log1p(rfm.drop(columns="user_id").clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf.cluster_id).transform("mean")
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()


def test_recommendations_exclude_owned_products_and_outperform_best_sellers(
    spark, data_dir
):
    purchases = run_sql_spec(data_dir, "product_ownership")[1]
    owned = {
        (user, product) for user, product, before_cutoff in purchases if before_cutoff
    }
    holdout = {
        (user, product)
        for user, product, before_cutoff in purchases
        if not before_cutoff
    }
    users = {user for user, _ in owned}
    buyer_counts = Counter(product for _, product in owned)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (user, product)
        for user in users
        for product in itertools.islice(
            (p for p in best_sellers if (user, p) not in owned), 10
        )
    }

    rows = collect_rows(queries.product_recommendations(spark, data_dir))
    recommended = {(user, product) for user, _, product in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(users, range(1, 11))
    )
    assert len(recommended) == len(rows) and not recommended & owned
    assert all(product in buyer_counts for _, product in recommended)
    hits, baseline_hits = (
        len({user for user, _ in pairs & holdout}) for pairs in (recommended, baseline)
    )
    assert hits >= 1.25 * baseline_hits


def test_recommends_remaining_products_when_customer_owns_most(
    spark, tmp_path, as_if_large
):
    owned = [(1, product) for product in range(27)] + [
        (2, product) for product in range(30)
    ]
    owned.append((3, 29))
    item = {"status": "Complete", "created_at": "2024-01-01"}
    items = [
        {**item, "user_id": user, "product_id": product} for user, product in owned
    ]
    result = queries.product_recommendations(
        spark, write_tables(tmp_path, raw_order_items=items)
    )
    rows = collect_rows(result, "user_id", "product_id")
    assert Counter(user for user, _ in rows) == {1: 3, 3: 10}
    assert {product for user, product in rows if user == 1} == {27, 28, 29}


@pytest.mark.parametrize(
    ("query", "columns", "change"),
    [
        (queries.clv_prediction, ["user_id", "predicted_revenue"], {"user_id": 1}),
        (
            queries.churn_prediction,
            ["user_id", "churn_probability"],
            {"status": "Cancelled"},
        ),
        (
            queries.product_recommendations,
            ["user_id", "product_id"],
            {"product_id": 77},
        ),
        (
            queries.return_risk,
            ["order_item_id", "return_probability"],
            {"status": "Returned"},
        ),
        (
            queries.demand_forecast,
            ["product_category", "forecast_date", "predicted_units"],
            {},
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, data_root, tmp_path, query, columns, change
):
    source_dir = data_root / "sf0.001"
    table_names = ("raw_order_items", "raw_inventory_items", "raw_products")
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    for item in tables["raw_order_items"]:
        if (
            "2024-07" <= (item["created_at"] or "") < "3"
            and item["status"] == "Complete"
        ):
            item.update(change)
    for unit in tables["raw_inventory_items"]:
        unit["sold_at"] = unit["sold_at"] or "2024-12-04"
    restocked = [
        {**unit, "created_at": "2024-12-04"} for unit in tables["raw_inventory_items"]
    ]
    tables["raw_inventory_items"] += restocked

    result = query(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        collect_rows(result, *columns),
        collect_rows(query(spark, str(source_dir)), *columns),
    )


def test_saved_models_score_missing_and_unseen_feature_values(
    spark, data_root, tmp_path
):
    models = Models.from_folder(spark, str(data_root / "sf0.001"))
    products = models["stg_products"]
    model_paths = [str(tmp_path / name) for name in "ab"]
    returns.train(
        models["stg_order_items"], products, queries.ORDER_CUT_OFF, model_paths[0]
    )
    session_features = propensity.build_session_features(models["raw_clickstream"])
    propensity.train(session_features, queries.SESSION_CUT_OFF, model_paths[1])

    tables = {
        "raw_order_items": [{}, {"product_id": -1, "sale_price": float("nan")}],
        "raw_clickstream": make_click_rows(
            [
                make_click_json(1, "a", 0, None),
                make_click_json(2, "b", 0, browser="New"),
            ]
        ),
    }
    unseen_data = Models(lambda name: make_raw_df(spark, name, tables[name]))
    items = returns.score(unseen_data["stg_order_items"], products, model_paths[0])
    sessions = propensity.score(
        propensity.build_session_features(unseen_data["raw_clickstream"]),
        model_paths[1],
    )
    scores = collect_rows(items, "return_probability") + collect_rows(
        sessions, "purchase_probability"
    )
    assert len(scores) == 4 and all(0 < score < 1 for (score,) in scores)
