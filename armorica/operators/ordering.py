"""Order-dependent operators: first row per key, group fills, dense ids, ranks and tails.

Sources carry an explicit order column (``src_seq``, ``line_no`` or a (fetch_id, position)
pair), so "first" and "last" never depend on how Spark splits the data.  Keyed "first row"
operators are aggregations (``min_by``), not windows: they combine map-side, so a key that
holds a third of all rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armorica.session import cut_lineage


def null_safe_join_condition(left: DataFrame, right: DataFrame, left_keys, right_keys) -> Column:
    """Equality on every key pair where null equals null."""
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null-equals-null semantics; the right side's key columns are dropped."""
    renamed = right
    rkeys = []
    for k in keys:
        rk = f"__r_{k}"
        renamed = renamed.withColumnRenamed(k, rk)
        rkeys.append(rk)
    out = left.join(renamed, null_safe_join_condition(left, renamed, keys, rkeys), how)
    return out.drop(*rkeys)


def order_key(order) -> Column:
    """One orderable column from a column name or a list of names (compared left to right)."""
    if isinstance(order, str):
        return F.col(order)
    return F.struct(*[F.col(c) for c in order])


def dedup_first(df: DataFrame, keys: Sequence[str], order, counts: dict[str, Column] | None = None) -> DataFrame:
    """Keep the row with the smallest ``order`` per key; nulls in keys compare equal.

    ``order`` (a column or list of columns) must be unique.  ``counts`` names further columns to
    aggregate over all rows of a key.  Runs as one aggregation with map-side combine, so a hot key
    is reduced before the shuffle, which moves each key once.
    """
    cols, counts = df.columns, counts or {}
    # Grouping turns -0.0 into 0.0, so keys with fractions are also kept as the first row has them.
    exact = {f.name for f in df.schema.fields if not re.search("float|double", f.dataType.simpleString())}
    held = [c for c in cols if c not in exact.intersection(keys)] or cols
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*held), order_key(order)).alias("__first"),
                                  *[c.alias(name) for name, c in counts.items()])
    return first.select(*[F.col("__first")[c].alias(c) if c in held else F.col(c) for c in cols], *counts)


def distinct_rows(df: DataFrame, cols: Sequence[str], order) -> DataFrame:
    """Drop rows equal to an earlier row (by ``order``) in all of ``cols``."""
    return dedup_first(df, cols, order)


def fill_from_group(df: DataFrame, col: str, keys: Sequence[str], order, blank: Column,
                    filled_flag: str | None = None) -> DataFrame:
    """Give rows whose ``col`` is blank the value of the group's first non-blank row.

    The group's donor is the non-blank row with the smallest ``order``, even when it comes later
    than the row it fills.  Donors are found by aggregation (one row per group, combined
    map-side), and only the blank rows are joined to them: rows that already have a value never
    take part in the join's shuffle.  A hot group never has to fit in one task, because the
    donor side holds one row per group and adaptive skew handling may split the blank side.
    """
    is_blank = F.coalesce(blank, F.lit(False))
    donors = (
        df.filter(~is_blank)
        .groupBy(*keys)
        .agg(F.min_by(F.col(col), order_key(order)).alias("__donor"))
    )
    joined = join_null_safe(df.filter(is_blank), donors, keys, "left")
    # Both columns are computed from the row as it was before the fill.
    new_cols = {col: F.coalesce(F.col("__donor"), F.col(col))}
    if filled_flag:
        new_cols[filled_flag] = F.col("__donor").isNotNull()
    filled = joined.withColumns(new_cols).drop("__donor")
    kept = df.filter(~is_blank)
    if filled_flag:
        kept = kept.withColumn(filled_flag, F.lit(False))
    return filled.unionByName(kept)


def assign_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Dense ids ``start+1, start+2, ...`` in ``order`` (which must be unique), at any scale.

    Rows are range-partitioned and sorted on ``order``; each partition numbers its rows, and the
    row counts of the preceding partitions (one small number per partition) give the offset.
    The offsets form a table of one row per partition, broadcast to the numbering step; its size
    is bounded by the partition count, not by the data.  The numbered rows are written to the
    shared folder so that a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) for c in order]
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged, "ids")
    counts = {r["__pid"]: r["n"] for r in tagged.groupBy("__pid").agg(F.count("*").alias("n")).collect()}
    rows, total = [], 0
    for pid in sorted(counts):
        rows.append((pid, total))
        total += counts[pid]
    offsets = spark.createDataFrame(rows, "__pid int, __off long")
    within = F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "__pid", "inner")
    out = out.withColumn(id_col, (F.lit(start) + F.col("__off") + within + 1).cast("long"))
    return out.drop("__pid", "__pos", "__off")


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: str, rank_col: str,
                       bucket_width: int = 1_000_000) -> DataFrame:
    """1-based rank by ``order`` (a unique integer column) within each key group.

    A plain window would sort a hot group in one task.  Instead each group is cut into buckets of
    ``order`` (at most ``bucket_width`` distinct values each), rows are ranked within
    (key, bucket), and the sizes of earlier buckets of the same key are added.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    with_b = df.withColumn("__bucket", b)
    sizes = with_b.groupBy(*keys, "__bucket").agg(F.count("*").alias("__n"))
    w = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    inner = Window.partitionBy(*keys, "__bucket").orderBy(order)
    ranked = with_b.withColumn("__r", F.row_number().over(inner))
    joined = join_null_safe(ranked, offsets, [*keys, "__bucket"], "inner")
    return joined.withColumn(rank_col, (F.col("__off") + F.col("__r")).cast("int")).drop("__bucket", "__r", "__off")


def split_tail(df: DataFrame, n: int, order: str, partition: str, flag_col: str) -> DataFrame:
    """Flag the ``n`` rows with the highest ``order`` in each ``partition`` (e.g. a page's tail)."""
    if n <= 0:
        return df.withColumn(flag_col, F.lit(False))
    w = Window.partitionBy(partition).orderBy(F.col(order).desc())
    return df.withColumn(flag_col, F.row_number().over(w) <= n)


def preview(df: DataFrame, n: int, order: str) -> DataFrame:
    """The ``n`` first and ``n`` last rows in ``order``, with end ('head'/'tail') and 1-based pos."""
    cols = df.columns
    head = df.orderBy(F.col(order).asc()).limit(n)
    tail = df.orderBy(F.col(order).desc()).limit(n)
    wh = Window.orderBy(F.col(order).asc())
    wt = Window.orderBy(F.col(order).desc())
    head = head.select(F.lit("head").alias("end"), F.row_number().over(wh).cast("int").alias("pos"), *cols)
    tail = tail.select(F.lit("tail").alias("end"), F.row_number().over(wt).cast("int").alias("pos"), *cols)
    return head.unionByName(tail)
