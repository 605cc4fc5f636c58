"""Tests that sketch and sample estimates match exact results within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import rows, run_sql
from waybill.catalog import with_shared_views
from waybill.datasets import read_clean_lines
from waybill.model import DROPPED_COLUMNS
from waybill.reports import queries, sampling, sketches


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, sample_data, odd_folder, empty_folder):
    return {
        "sample": str(sample_data / "sf0.1"),
        "odd": odd_folder,
        "empty": empty_folder,
    }[request.param]


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return rows(run_sql(data_dir, with_shared_views(sql)))


def test_approx_active_customers_within_error_bound(spark, folder):
    exact_counts = query_exact_rows(
        folder,
        """SELECT ['month_region', 'month', 'region', 'all'][1 + grouping(order_month, order_region)],
            order_month, order_region, count(*), count(DISTINCT customer_id)
        FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY CUBE (order_month, order_region) HAVING count(*) > 0""",
    )
    estimates = rows(queries.approx_active_customers(spark, folder))
    assert estimates == [
        (*group, pytest.approx(n_customers, rel=0.03, abs=1))
        for *group, n_customers in exact_counts
    ]


def test_sketches_merge_across_batches(spark):
    group_exprs = ("'2018-01' AS order_month", "'Coast' AS order_region")
    lines_df = spark.range(90_000).selectExpr(
        "id", "id % 40000 AS customer_id", *group_exprs
    )
    first_df, second_df = (
        sketches.customer_sketches(lines_df.filter(predicate))
        for predicate in ("id < 30000", "id >= 30000")
    )
    sketches_df = first_df.union(second_df)
    grand_total = rows(
        sketches.estimate_active_customers(sketches_df).filter("grain = 'all'"),
        "n_lines",
        "approx_customers",
    )
    assert grand_total == [(90_000, pytest.approx(40_000, rel=0.03))]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """SELECT metric, shipping_mode, list(value ORDER BY value)
        FROM clean_lines
        UNPIVOT (value FOR metric IN (sales_value AS sales, profit_value AS profit, shipping_delay AS delay))
        GROUP BY ALL"""
    groups = {
        (metric, mode): values for metric, mode, values in query_exact_rows(folder, sql)
    }
    estimates = rows(queries.approx_measure_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*group, p) for group in groups for p in sketches.PERCENTILES
    ]
    for metric, mode, percentile, n, value in estimates:
        values, target_rank, tolerance = (
            groups[metric, mode],
            n * percentile / 100,
            0.002 * n + 1,
        )
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_heavy_hitters_within_error_bound(spark, folder):
    sql = """SELECT kind, id, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS n_lines, count(*)
        FROM clean_lines UNPIVOT (id FOR kind IN (customer_id AS customer, product_id AS product)) GROUP BY kind, id"""
    exact_counts = {
        (kind, key, n_lines): count
        for kind, key, n_lines, count in query_exact_rows(folder, sql)
    }
    estimates = {
        tuple(key): count
        for *key, count in rows(queries.approx_heavy_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * key[2]
    } <= set(estimates)
    for key, count in estimates.items():
        assert (
            exact_counts[key] >= 0.008 * key[2]
            and abs(count - exact_counts[key]) <= 0.002 * key[2]
        )


def test_finds_heavy_hitter_at_exact_threshold_among_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SPLITS_PER_MERGE", 3)
    customer_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 140 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    lines_df = spark.range(0, 420_000, 1, 8).selectExpr(
        f"{customer_expr} AS customer_id", "bigint(NULL) AS product_id"
    )
    assert rows(sketches.find_heavy_hitters(lines_df), "kind", "key_value") == [
        ("customer", -3),
        ("customer", -1),
    ]


def test_sampled_kpi_preview_within_four_standard_errors(spark, folder, store):
    sql = """SELECT order_region, count(*), avg(sales), stddev_pop(sales), avg(late), stddev_pop(late)
        FROM (SELECT *, coalesce(sales_value, 0) AS sales, is_late::INT AS late FROM clean_lines) GROUP BY ALL"""
    estimates = rows(queries.sampled_kpi_preview(spark, folder, store.root.path))
    for estimate, (region, n, mean_sales, sales_sd, late_rate, late_sd) in zip(
        estimates, query_exact_rows(folder, sql), strict=True
    ):
        sample_size = min(n, max(1000, math.ceil(n / 100)))
        margin_factor = 0 if sample_size == n else 4 / math.sqrt(sample_size)
        assert estimate[:3] == (region, n, sample_size)
        assert estimate[3] / n == pytest.approx(
            mean_sales, abs=margin_factor * sales_sd + 1e-9
        )
        assert estimate[4] == pytest.approx(
            late_rate, abs=margin_factor * late_sd + 1e-9
        )
    assert not set(store.read("sampled_lines").columns) & set(DROPPED_COLUMNS)


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(sampling, "LOT_BITS", 4)
    lines_df = read_clean_lines(spark, str(sample_data / "sf0.01")).select(
        "order_region", "line_no"
    )

    def collect_sample(df, seed):
        return rows(
            sampling.sample_by_region(df, seed, one_in=10, at_least=5),
            "order_region",
            "line_no",
        )

    lowest_hash_df = lines_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY order_region ORDER BY xxhash64(3L, line_no)) AS place",
        "greatest(5, ceil(count(*) OVER (PARTITION BY order_region) / 10)) AS size",
    ).filter("place <= size")
    assert (
        collect_sample(lines_df.repartition(5), 3)
        == rows(lowest_hash_df, "order_region", "line_no")
        != collect_sample(lines_df, 4)
    )
