"""Tests that the trained models beat simple baselines on held-out lines and have no target leakage."""

from __future__ import annotations

import numpy as np
import pytest

from tests import odd_feeds
from tests.support import (
    assert_same_table,
    make_clean_lines_df,
    line,
    rows,
    run_sql,
    write_feeds,
)
from waybill.catalog import with_shared_views
from waybill.learning import queries
from waybill.learning.clusters import cluster_customers
from waybill.learning.lateness import fit_lateness, score_lateness
from waybill.learning.profit import estimate_profit, fit_margins


def run_reference_query(data_dir, sql: str):
    return run_sql(data_dir, with_shared_views(sql))


def test_lateness_model_beats_shipping_mode_baseline(spark, sample_data):
    sql = """SELECT line_no, shipping_delay > 0 AS late, coalesce(
            avg(IF(order_day < DATE '2018-01-01', late::INT, NULL)) OVER (PARTITION BY shipping_mode), 0.5) AS baseline
        FROM clean_lines QUALIFY order_day >= DATE '2018-01-01'"""
    reference = np.array(
        rows(run_reference_query(sample_data / "sf0.1", sql)), dtype=float
    )
    scored = np.array(
        rows(queries.late_shipment_classifier(spark, str(sample_data / "sf0.1"))),
        dtype=float,
    )
    np.testing.assert_array_equal(scored[:, :2], reference[:, :2])
    assert ((0 <= scored[:, 2]) & (scored[:, 2] <= 1)).all()
    assert np.nanmean((scored[:, 2] - reference[:, 1]) ** 2) < 0.97 * np.nanmean(
        (reference[:, 2] - reference[:, 1]) ** 2
    )


def test_profit_model_beats_overall_margin_baseline(spark, sample_data):
    sql = """SELECT line_no, profit_value,
            sales_value * sum(profit_value) FILTER (training) OVER () / sum(sales_value) FILTER (training) OVER ()
        FROM (SELECT *, order_day < DATE '2018-01-01' AND profit_value IS NOT NULL AS training FROM clean_lines)
        WHERE sales_value IS NOT NULL QUALIFY NOT training"""
    reference = np.array(
        rows(run_reference_query(sample_data / "sf0.1", sql)), dtype=float
    )
    scored = np.array(
        rows(queries.line_profit_model(spark, str(sample_data / "sf0.1"))), dtype=float
    )
    np.testing.assert_array_equal(scored[:, :2], reference[:, :2])
    assert np.isfinite(scored[:, 2]).all()
    assert np.nanmean(np.abs(scored[:, 2] - reference[:, 1])) < 0.7 * np.nanmean(
        np.abs(reference[:, 2] - reference[:, 1])
    )


@pytest.mark.parametrize(
    "query", [queries.late_shipment_classifier, queries.line_profit_model]
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_folder, tmp_path, query
):
    lines = odd_feeds.build()["order_lines"]
    label_overrides = {"days_real": "99", "order_profit": "-5"}
    altered = [
        row | label_overrides if "2018" in str(row["order_date"]) else row
        for row in lines
    ]
    before_df, after_df = (
        query(spark, path)
        for path in (odd_folder, write_feeds(tmp_path, order_lines=altered))
    )
    predictions = rows(before_df, "line_no", before_df.columns[2])
    assert predictions and all(np.isfinite(prediction) for _, prediction in predictions)
    assert_same_table(
        after_df.drop(after_df.columns[1]), before_df.drop(before_df.columns[1])
    )


@pytest.mark.parametrize(
    "query", [queries.late_shipment_classifier, queries.line_profit_model]
)
def test_prediction_is_null_without_training_data(spark, tmp_path, query):
    assert [
        row[2]
        for row in rows(query(spark, write_feeds(tmp_path, order_lines=[line(1)])))
    ] == [None]


def test_models_trained_on_one_line_score_unseen_feature_values(spark, tmp_path):
    lines = [
        line(1, order_date="2017-05-05"),
        line(2, shipping_mode=None, category_name="New", price=None),
    ]
    data_dir = write_feeds(tmp_path, order_lines=lines)
    ((_, actual_late, probability),) = rows(
        queries.late_shipment_classifier(spark, data_dir)
    )
    assert actual_late is False and 0 <= probability < 0.5
    assert rows(queries.line_profit_model(spark, data_dir)) == [
        (2, 10, pytest.approx(10))
    ]


@pytest.mark.parametrize("margins", [(0.125, 0.125), (-6, -6), (-6, 0.1234567)])
def test_fit_margins_recovers_margins_of_any_magnitude(spark, margins):
    lines_df = spark.range(4000).selectExpr(
        "date_from_unix_date(int(id / 10)) AS order_day",
        "string(id % 2) AS category_name",
        "1D AS price",
        "double(id % 97 + 1) AS sales_value",
        "sales_value * IF(id % 2 = 0, {}D, {}D) AS profit_value".format(*margins),
    )
    scored_df = estimate_profit(lines_df, fit_margins(lines_df, prior_lines=0))
    assert scored_df.where("abs(predicted_profit - profit_value) > 1e-9").isEmpty()


def test_predicts_late_rate_per_shipping_mode_when_other_features_are_noise(spark):
    lines_df = spark.range(20_000).selectExpr(
        "date_from_unix_date(int(id / 50)) AS order_day",
        "string(id % 3) AS shipping_mode",
        "double(id % 5) AS days_scheduled",
        "string(id % 23) AS order_region",
        "pmod(hash(id), 10) < 1 + 3 * (id % 3) AS is_late",
        "double(is_late) AS shipping_delay",
    )
    scored_df = score_lateness(lines_df, fit_lateness(lines_df))
    diff_df = scored_df.selectExpr(
        "late_probability - avg(shipping_delay) OVER (PARTITION BY shipping_mode) AS gap"
    )
    assert diff_df.where("abs(gap) > 1e-12").isEmpty()


@pytest.mark.parametrize(
    ("limit", "query"),
    [
        ("lateness.MAX_ITERATIONS", queries.late_shipment_classifier),
        ("clusters.MAX_STEPS", queries.customer_clusters),
    ],
)
def test_fit_logs_when_iteration_limit_is_reached(
    spark, odd_folder, monkeypatch, caplog, limit, query
):
    monkeypatch.setattr(f"waybill.learning.{limit}", 0)
    query(spark, odd_folder)
    assert " in 0 " in caplog.text


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_customers_are_assigned_to_nearest_centroid(
    spark, sample_data, odd_folder, data
):
    data_dir = odd_folder if data == "odd" else str(sample_data / "sf0.01")
    sql = """SELECT customer_id, ((SELECT max(order_day) FROM clean_lines) - max(order_day))::INT AS recency_days,
            count(*) AS n_lines, round(coalesce(sum(sales_value), 0), 4) AS total_sales, avg(is_late::INT) AS late_share
        FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    actual = queries.customer_clusters(spark, data_dir).toArrow()
    assert_same_table(
        actual.drop_columns("cluster"), run_reference_query(data_dir, sql)
    )

    pdf = actual.to_pandas()
    log_sales = np.log1p(pdf.total_sales.clip(0))
    features = np.column_stack(
        [pdf.recency_days, np.log(pdf.n_lines), log_sales, pdf.late_share]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(pdf.cluster) == set(range(5))
    centroids = np.array(
        [features[pdf.cluster == cluster].mean(0) for cluster in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1)
            == pdf.cluster
        )
        >= 0.98
    )


@pytest.mark.parametrize("n_points", [0, 1, 3, 5])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, n_points):
    amounts = [str(10**power) for power in range(n_points)]
    lines = [
        line(n, customer_id=n, sales_amount=amount)
        for n, amount in enumerate(amounts + amounts[:1] * 200)
    ]
    assignments = set(
        rows(
            cluster_customers(make_clean_lines_df(spark, lines)),
            "total_sales",
            "cluster",
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(range(n_points))


def test_recency_reference_date_includes_lines_with_null_customer(spark):
    lines = [
        line(1, order_date="2018-01-01"),
        line(2, order_date="2018-01-11", customer_id=None),
    ]
    assert rows(
        cluster_customers(make_clean_lines_df(spark, lines)),
        "customer_id",
        "recency_days",
    ) == [(1, 10)]
