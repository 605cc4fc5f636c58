"""Skew-resistant joins for data where a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr, posexplode, xxhash64

from waybill.operators.sizes import fits_broadcast, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_HITS = 20
MAX_HOT_KEYS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def sample_hot_key_hashes(
    rows: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Return the hashes of each join key's most frequent values, estimated from a single sample.

    The hashes only affect how a join is partitioned, never its result.
    """
    if not join_keys:
        return []
    hashes = posexplode(array(*(xxhash64(*on) for on in join_keys))).alias(
        "key", "key_hash"
    )
    counts_df = (
        rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("key", "key_hash")
        .count()
    )
    hot_keys = (
        counts_df.filter(col("count") >= HOT_KEY_MIN_HITS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS * len(join_keys))
    )
    return [
        [row.key_hash for row in hot_keys if row.key == key_index]
        for key_index in range(len(join_keys))
    ]


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table with unique keys, using null-safe equality.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise the join is
    salted: rows with a hot key are spread across all partitions, and only that key's lookup row is replicated
    to each. ``keys_from`` is a DataFrame with the same keys that is cheaper to sample than ``rows``.
    """
    return join_lookups(rows, [(lookup_df, on)], keys_from=keys_from)


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup on its own key as ``join_lookup`` does, detecting all hot keys from a single sample."""
    large_lookup_keys = [
        tuple(on) for lookup_df, on in lookups if not fits_broadcast(lookup_df)
    ]
    hot_hashes = dict(
        zip(
            large_lookup_keys,
            sample_hot_key_hashes(
                rows if keys_from is None else keys_from, large_lookup_keys
            ),
        )
    )
    for lookup_df, on in lookups:
        rows = _salted_join(rows, lookup_df, on, hot_hashes.get(tuple(on), []))
    return rows


def join_lookups_separately(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    row_id_col: str,
    *,
    keys_from: DataFrame | None = None,
) -> tuple[DataFrame, list[DataFrame]]:
    """Join lookups as ``join_lookups`` does, without shuffling full rows for every large table.

    Return the rows joined to the small tables, plus narrow DataFrames of the unique ``row_id_col`` and the columns
    of one or two large tables. Each requires a scan of ``rows``, or of ``keys_from``, which must have the same
    ids and keys.
    """
    source_df = rows if keys_from is None else keys_from
    small_lookups = []
    large_lookups = []
    for lookup_df, on in lookups:
        (small_lookups if fits_broadcast(lookup_df) else large_lookups).append(
            (lookup_df, on)
        )
    join_groups = []
    for (lookup_df, on), hot_hashes in zip(
        large_lookups, sample_hot_key_hashes(source_df, [on for _, on in large_lookups])
    ):
        # Carrying one key column through one other join shuffles about as much data as a separate DataFrame would.
        unpaired_groups = [joins for joins in join_groups if len(joins) == 1]
        if len(on) == 1 and unpaired_groups:
            unpaired_groups[0].append((lookup_df, on, hot_hashes))
        else:
            join_groups.append([(lookup_df, on, hot_hashes)])
    return join_lookups(rows, small_lookups), [
        _join_narrow_lookups(source_df, row_id_col, joins) for joins in join_groups
    ]


def _join_narrow_lookups(
    rows: DataFrame,
    row_id_col: str,
    joins: Sequence[tuple[DataFrame, Sequence[str], Sequence[int]]],
) -> DataFrame:
    key_cols = dict.fromkeys(column for _, on, _ in joins for column in on)
    narrow_df = rows.select(row_id_col, *key_cols)
    for lookup_df, on, hot_hashes in joins:
        narrow_df = _salted_join(narrow_df, lookup_df, on, hot_hashes)
    return narrow_df.drop(*key_cols)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    if not hot_hashes:
        return null_safe_join(rows, lookup_df, on, "left")
    is_hot = f"xxhash64({', '.join(on)}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    n_salts = f"IF({is_hot}, {get_shuffle_partitions(rows)}, 1)"
    # Salting by partition id spreads even identical rows and is stable across task retries.
    salted_df = rows.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return null_safe_join(salted_df, replicated_df, [*on, "_salt"], "left").drop(
        "_salt"
    )


def flag_membership(
    rows: DataFrame,
    column: str,
    ids_df: DataFrame,
    flag_col: str,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``column`` is in ``ids_df``, a single column of distinct values."""
    lookup_df = ids_df.selectExpr(
        f"{ids_df.columns[0]} AS {column}", f"true AS {flag_col}"
    )
    return join_lookup(rows, lookup_df, [column], keys_from=keys_from).withColumn(
        flag_col, expr(f"{flag_col} IS NOT NULL")
    )


def unseen(rows: DataFrame, history: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` against a much larger ``history``. Keys must be unique and non-null on both sides.

    The history is first semi-joined to the incoming keys, which avoids shuffling it if ``rows`` can be broadcast.
    """
    on = list(on)
    return rows.join(
        history.select(*on).join(rows.select(*on), on, "left_semi"), on, "left_anti"
    )
