"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armorica.session import cut_lineage

MOST_BROADCAST = 10_000  # sources whose rates are sent to every task; more are joined by a shuffle


def cumulative(rates: pa.Array) -> pa.Array:
    """For each mean rate, the chances of at most 0, 1, 2, ... copies, until nothing is left."""
    out = []
    for rate in rates.to_pylist():
        k = np.arange(int(rate + 12 * math.sqrt(rate) + 20))
        log_factorial = np.array([math.lgamma(i + 1) for i in k])
        out.append(np.cumsum(np.exp(k * math.log(rate) - rate - log_factorial)) if rate > 0 else np.ones(1))
    return pa.array(out, pa.list_(pa.float64()))


def source_rates(docs: DataFrame, by: str = "source", weights: dict[str | None, float] | None = None,
                 smoothing: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``source, size, rate, chances`` for each source: how often its documents repeat on average.

    ``weights`` are the sources' shares of the mixture; a source that they leave out has none.
    Without them a source's weight is its size to the power ``smoothing``, so that small sources
    count more than by their size.  The mixture has ``epochs`` times as many documents as ``docs``.
    """
    sizes = docs.groupBy(F.col(by).alias("source")).agg(F.count("*").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        asked = docs.sparkSession.createDataFrame([*weights.items()], "name string, weight double")
        sizes = sizes.join(F.broadcast(asked), F.col("source").cast("string").eqNullSafe(F.col("name")), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sizes = cut_lineage(sizes, "sources")
    rows, total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(float(total or 1)) * F.lit(epochs * (rows or 0)) / F.col("size")
    return sizes.select("source", "size", rate.alias("rate")).withColumn(
        "chances", F.arrow_udf(cumulative, "array<double>")("rate"))


def mix_sources(docs: DataFrame, by: str = "source", weights: dict[str | None, float] | None = None,
                smoothing: float = 0.5, epochs: float = 1.0, seed: int = 0, copy: str = "copy") -> DataFrame:
    """``docs`` repeated so that their sources have the target weights, in random order.

    A document's number of copies is drawn from a Poisson distribution with its source's rate, by a
    hash of ``seed``, ``doc_id`` and ``text``; so a lost task draws the same again.  ``copy`` numbers
    the copies from 1, in place of a column of that name.  Documents without a source are one source.
    Repeated rows have equal numbers of copies each.
    """
    rates = cut_lineage(source_rates(docs, by, weights, smoothing, epochs), "rates")
    rates = rates.select(F.struct(F.col("source").alias("name"), "chances").alias("__rate"))
    if rates.count() <= MOST_BROADCAST:
        rates = F.broadcast(rates)
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != copy.lower()]
    drawn = docs.select(*others, F.xxhash64(F.lit(seed), "doc_id", "text").alias("__key"))
    drawn = drawn.join(rates, F.col(by).eqNullSafe(F.col("__rate.name")))
    uniform = F.shiftrightunsigned("__key", 11) / F.lit(float(2**53))
    times = F.size(F.filter("__rate.chances", lambda chance: chance <= uniform))
    drawn = drawn.withColumn("__times", times).filter("__times > 0")
    copies = drawn.select(*others, "__key", F.explode(F.sequence(F.lit(1), "__times")).alias(copy))
    order = F.xxhash64(F.lit(seed + 1), "__key", F.col(copy))
    return copies.withColumn("__key", order).repartition("__key").sortWithinPartitions("__key").drop("__key")
