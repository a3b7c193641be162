"""Data-quality profiles returned as tables: nulls, repeats, distinct values, summaries.

Every profile is an aggregation that combines map-side; none collects a column's values to one
task or to the driver.  Value lists are only built for columns already known to have at most a
handful of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armorica.operators.ordering import join_null_safe, rank_within_groups


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: dict) -> DataFrame:
    """Null count and percentage per column of each table, plus a '*' total row per table.

    Empty strings are values, not nulls.  The percentage is null for an empty table.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("__total")] + [F.count_if(F.col(c).isNull()).alias(f"n_{i}")
                                                   for i, c in enumerate(df.columns)]
        counts = df.agg(*aggs)
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"))
                         for i, c in enumerate(df.columns)],
                       F.struct(F.lit("*").alias("column_name"),
                                sum((F.col(f"n_{i}") for i in range(len(df.columns))), F.lit(0)).alias("null_count")))
        rows = counts.select(F.col("__total").alias("total"), F.explode(cols).alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", F.col("c.null_count").cast("long").alias("null_count"),
            F.col("total").cast("long").alias("total"))
        parts.append(rows.withColumn(
            "null_pct",
            F.when((F.col("column_name") != "*") & (F.col("total") > 0),
                   F.col("null_count") * 100.0 / F.col("total")).cast("double")))
    return _union(parts)


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(rows, duplicates): rows beyond the first per key; nulls compare equal."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("__n"))
    return per_key.agg(F.sum("__n").alias("rows"), F.count("*").alias("__distinct")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("__distinct")).cast("long").alias("duplicates"))


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every member of each key group with two or more rows, with group size and rank by ``order``."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size")).filter(F.col("group_size") > 1)
    members = join_null_safe(df, sizes, list(keys), "inner")
    return rank_within_groups(members, list(keys), order, "group_rank")


def _as_text(df: DataFrame, c: str):
    dtype = dict(df.dtypes)[c]
    col = F.col(c)
    if dtype in ("double", "float"):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def distinct_profile(df: DataFrame, max_values: int = 10) -> DataFrame:
    """Distinct non-null count per column, with the sorted values when there are few."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns
    ])).alias("p")).select("p.column_name", "p.value").filter(F.col("value").isNotNull())
    distinct_pairs = pairs.distinct()
    counts = distinct_pairs.groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    few = counts.filter(F.col("distinct_count") <= max_values).select("column_name")
    samples = distinct_pairs.join(F.broadcast(few), "column_name", "left_semi").groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("sample_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counts, "column_name", "left").join(samples, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        F.when(F.coalesce(F.col("distinct_count"), F.lit(0)) <= max_values,
               F.coalesce(F.col("sample_values"), F.array().cast("array<string>"))).alias("sample_values"))


def describe_table(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, distinct count, most frequent value and its count.

    Ties for the most frequent value go to the smallest value (numeric order for numbers,
    code-point order for text).
    """
    parts = []
    for c in df.columns:
        freq = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("__n"))
        best = F.min_by(F.col(c), F.struct((-F.col("__n")).alias("a"), F.col(c).alias("b")))
        summary = freq.agg(
            F.sum("__n").alias("non_null"), F.count("*").alias("distinct_values"),
            best.alias("__top"), F.max("__n").alias("freq"))
        parts.append(summary.select(
            F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
            F.col("distinct_values").cast("long").alias("distinct_values"),
            F.col("__top").cast("string").alias("top"), F.col("freq").cast("long").alias("freq")))
    return _union(parts)


def approx_distinct_profile(tables: dict, lg_registers: int = 14) -> DataFrame:
    """Approximate distinct count per column (one HyperLogLog sketch each), exact row counts, one pass per table.

    The standard error with ``lg_registers`` of 14 is 0.8 percent.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("__rows"), *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_registers)).alias(f"d_{i}")
            for i, c in enumerate(df.columns)])
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("approx_distinct"))
                        for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.col("__rows").alias("rows"), F.explode(arr).alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", F.coalesce("c.approx_distinct", F.lit(0)).cast("long").alias(
                "approx_distinct"), F.col("rows").cast("long").alias("rows")))
    return _union(parts)


def table_counts(tables: dict) -> DataFrame:
    """Row count of each table."""
    return _union([df.agg(F.count("*").cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])
