"""Tests numbering, joins and checks against naive equivalents, with a hot key holding a third of the rows."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_same_table, make_df, rows
from waybill.model import DIM_DATE, Table
from waybill.operators.columns import MissingColumnsError, drop_columns, rename_columns
from waybill.operators.integrity import find_key_violations
from waybill.operators.joins import (
    sample_hot_key_hashes,
    join_lookup,
    null_safe_join,
    unseen,
)
from waybill.operators.numbering import (
    number_rows,
    add_running_totals,
    assign_range_slices,
)


@pytest.fixture(params=["small", "large"])
def any_scale(request, spark, large_scale_spark):
    return spark if request.param == "small" else large_scale_spark


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id().alias("task")).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def single_partition_rows(node) -> Iterator[int]:
    """Yield the row count of each single-partition shuffle in an executed plan."""
    if node.nodeName() == "Exchange" and node.outputPartitioning().numPartitions() == 1:
        yield node.metrics().apply("shuffleRecordsWritten").value()
    children = node.children()
    for child in (
        [node.plan()]
        if "QueryStage" in node.nodeName()
        else map(children.apply, range(children.size()))
    ):
        yield from single_partition_rows(child)


@pytest.mark.parametrize("position", ["id * 97 - 100000", "xxhash64(id)"])
def test_number_rows_matches_row_number_window(any_scale, position):
    df = any_scale.range(3000).selectExpr(
        f"{position} AS line_no", "IF(id % 3 = 0, 'big', string(id % 7)) AS file"
    )
    numbered_df = number_rows(
        number_rows(df, ["file", "line_no"], "overall"),
        ["line_no"],
        "within",
        per=["file"],
    )
    expected_df = df.selectExpr(
        "*",
        "bigint(row_number() OVER (ORDER BY file, line_no)) AS overall",
        "bigint(row_number() OVER (PARTITION BY file ORDER BY line_no)) AS within",
    )
    assert_same_table(numbered_df, expected_df)


def test_number_rows_distributes_rows_across_partitions(large_scale_spark):
    numbered_df = number_rows(large_scale_spark.range(200_000), ["id"], "number")
    assert largest_task_share(numbered_df.filter("number = id + 1")) < 0.33


def test_high_cardinality_leading_sort_key_avoids_single_partition_bottleneck(
    large_scale_spark,
):
    arrivals_df = large_scale_spark.range(200_000).selectExpr(
        "timestamp_seconds(id) AS received_at", "-id AS line_no"
    )
    mismatched_df = number_rows(
        arrivals_df, ["received_at", "line_no"], "number"
    ).filter("number != 1 - line_no")
    assert mismatched_df.collect() == []
    assert (
        0
        < sum(
            single_partition_rows(
                mismatched_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        < 20
    )


def test_running_totals_match_window_sums(any_scale):
    df = any_scale.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 5) AS shop", "id % 11 - 5 AS amount"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY shop ORDER BY amount DESC, id) AS running_sum",
        "sum(amount) OVER (PARTITION BY shop) AS overall_sum",
    )
    assert_same_table(
        add_running_totals(
            df, {"sum": col("amount")}, [desc("amount"), "id"], by=["shop"]
        ),
        expected_df,
    )


def test_range_slices_split_single_group_across_partitions(large_scale_spark):
    df = large_scale_spark.range(20_000).selectExpr("7 AS customer", "id")
    assert largest_task_share(assign_range_slices(df, ["customer", "id"])) < 0.3


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_join_lookup_salts_hot_key_without_changing_results(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    facts_df = session.range(0, 60_000, 1, 24).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 9001) AS key", "-0.0D AS price"
    )
    dim_df = session.range(8000).selectExpr(
        "nullif(id, 0) AS key", "0.0D AS price", "id + 100 AS member"
    )
    salted_df = join_lookup(facts_df, dim_df, ["key", "price"])
    unsalted_df = null_safe_join(facts_df, dim_df, ["key", "price"], "left")
    assert_same_table(
        salted_df.groupBy("key", "member").count(),
        unsalted_df.groupBy("key", "member").count(),
    )
    assert (
        largest_task_share(salted_df.filter("member IS NULL OR member > 0"))
        < 0.12
        < 0.33
        < largest_task_share(unsalted_df)
    )


def test_sampling_detects_hot_values_for_multiple_join_keys(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS a", "id AS b", "IF(id % 3 = 1, -2, id) AS c"
    )
    hot_hash_a, hot_hash_c = spark.sql("SELECT xxhash64(-1L), xxhash64(-2L)").first()
    assert sample_hot_key_hashes(df, [["a"], ["b"], ["c"]]) == [
        [hot_hash_a],
        [],
        [hot_hash_c],
    ]


def test_unseen_excludes_rows_already_in_history(any_scale):
    history_df = any_scale.range(100).selectExpr(
        "timestamp_micros(id DIV 10) AS at", "id"
    )
    batch_df = any_scale.range(95, 105).selectExpr(
        "timestamp_micros(id DIV 10) AS at", "id"
    )
    assert rows(unseen(batch_df, history_df, ["at", "id"]), "id") == [
        (n,) for n in range(100, 105)
    ]
    assert unseen(batch_df.limit(0), history_df, ["at", "id"]).isEmpty()


def test_find_key_violations_reports_duplicate_and_missing_keys(spark):
    fact_table = Table(
        "fact",
        {"fact_id": "bigint", "date_id": "bigint"},
        "file",
        references={"date_id": DIM_DATE},
    )
    dates_df = make_df(spark, date_id=[1, 2, 2])
    facts_df = make_df(spark, fact_id=[1, 1, 2, 3], date_id=[1, 1, 9, None])
    violations = rows(find_key_violations({DIM_DATE: dates_df, fact_table: facts_df}))
    assert violations == [
        ("dim_date", 2, 2),
        ("dim_date", 9, 0),
        ("dim_date", None, 0),
        ("fact", 1, 2),
    ]


def test_drop_and_rename_raise_on_missing_or_conflicting_columns(spark):
    df = make_df(spark, Email=["made-up@example.invalid"], city=["Aston"])
    with pytest.raises(MissingColumnsError, match="email"):
        drop_columns(df, ["email"])
    with pytest.raises(ValueError, match="city"):
        rename_columns(df, {"Email": "City"})
