"""Document fingerprints by spot signatures: chains of content words that follow common words.

Common words ("the", "is", "der", "les") are spread evenly over running text and rare in menus and
lists.  Each of them, an anchor, gives one signature: itself and the next content words after it.
A text's fingerprint is the set of its signatures, and two texts are as alike as these sets.

``similar_groups`` finds all texts that are alike.  Sets are partitioned by their length, so that a
set meets only those of its own partition and of the next one, and only by its rarest signatures.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armorica.llm.components import components
from armorica.llm.hyperminhash import around_centres
from armorica.llm.words import PUNCTUATION, Lexicon, blocks, hash_of, mix, segments
from armorica.session import cut_lineage

ANCHORS = """the a an of and to in is are was that it for with as on be this by from at or
der die das den dem des ein eine und ist zu von mit auf für nicht sich im
le la les un une des du de et est que qui en dans pour par sur
el los las una y es por con para del se no lo""".split()
CHAIN = 2

_FACTORS = mix(np.arange(1, CHAIN + 2, dtype=np.uint64)) | np.uint64(1)
_COMMON = Lexicon(np.array([hash_of(w) for w in dict.fromkeys(ANCHORS)], dtype=np.uint64), np.ones(len(set(ANCHORS))))


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct signatures, as sorted 32-bit hashes.

    A text's beginning counts as an anchor, so that every text with content words has a signature.
    One without content words has that of its words or, if it has none, of its characters.
    """
    out = []
    for block in blocks(texts):
        parts = [(s.hashes(), s.text) for s in segments(block, between=PUNCTUATION)]
        word = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)])
        text = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
        common = np.zeros(len(word), dtype=bool)
        common[_COMMON.find(word)[0]] = True
        content, owner = word[~common], text[~common]
        first = np.unique(text, return_index=True)[1]
        at = np.append(np.flatnonzero(common), first)
        anchor = np.append(word[common], np.zeros(len(first), np.uint64))
        rank = np.cumsum(~common)[at] - ~common[at]
        value = anchor * _FACTORS[0]
        full = np.ones(len(at), dtype=bool)
        for j in range(CHAIN):
            there = rank + j < len(content)
            there[there] = owner[(rank + j)[there]] == text[at[there]]
            value[there] += content[(rank + j)[there]] * _FACTORS[j + 1]
            full &= there
        full[len(at) - len(first):] = True  # a short text's beginning counts with what follows
        value, belongs = (mix(value) >> np.uint64(32)).astype(np.uint32)[full], text[at][full]
        order = np.argsort(belongs, kind="stable")
        sets = np.split(value[order], np.searchsorted(belongs[order], np.arange(1, len(block))))
        for i, s in enumerate(sets):
            if len(s) < 2 and len(block[i].as_py() or ""):
                whole = np.frombuffer(block[i].as_py().lower().encode(), dtype=np.uint8).astype(np.uint64)
                s = np.append(s, np.uint32(mix(np.array([(mix(whole + (np.arange(len(whole), dtype=np.uint64) << np.uint64(8)))).sum(dtype=np.uint64)]))[0] >> np.uint64(32)))
            out.append(np.unique(s))
    return out


def fingerprints(texts: pa.Array) -> pa.Array:
    """The signatures of each text as one string; a text without characters, or null, has an empty one."""
    return pa.array([base64.b64encode(s.astype("<u4").tobytes()).decode() for s in signatures(texts)], pa.string())


def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the signature sets of two fingerprints; 1 if both are empty."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
        if x == y:
            out.append(1.0)
            continue
        s, t = (np.frombuffer(base64.b64decode(v or ""), dtype="<u4") for v in (x, y))
        both = len(np.intersect1d(s, t, assume_unique=True))
        out.append(both / (len(s) + len(t) - both))
    return pa.array(out, pa.float64())


def with_fingerprint(docs: DataFrame, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text."""
    return docs.withColumn(column, F.arrow_udf(fingerprints, "string")(text))


def with_next_text(docs: DataFrame, rows_per_bucket: int = 2_000) -> DataFrame:
    """``doc_id, text, next_text`` in descending order of ``doc_id``; after the last comes the first.

    Rows without a ``doc_id`` come last, and rows of one ``doc_id`` in the order of their texts.
    Buckets of neighbouring ids are ordered each on its own.  A bucket also gets the first row of
    the one that follows it, so that the text moves once and no task sees all rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1))
    n = docs.count()
    parts = n // rows_per_bucket + 1
    shares = [i / parts for i in range(1, parts)]
    edges = docs.agg(F.percentile_approx(key, shares, 20 * parts)).first()[0] if shares and n else []
    edges = np.array(sorted(set(edges or [])), dtype=np.int64)

    def bucket(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(), side="left"), pa.int64())

    placed = docs.withColumn("key", key).withColumn("bucket", F.arrow_udf(bucket, "long")("key"))
    firsts = sorted(placed.groupBy("bucket").agg(F.min("key")).collect())  # one small row for each bucket
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def guest_of(keys: pa.Array) -> pa.Array:
        return pa.array([before.get(k) for k in keys.to_pylist()], pa.int64())

    places = F.array(F.struct("bucket", F.lit(False).alias("guest")),
                     F.struct(F.arrow_udf(guest_of, "long")("key").alias("bucket"), F.lit(True).alias("guest")))
    placed = placed.select("doc_id", "text", "key", F.explode(F.filter(places, lambda p: p.bucket.isNotNull())).alias("p"))
    order = Window.partitionBy("p.bucket").orderBy("p.guest", "key", "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).filter("not p.guest").select("doc_id", "text", "next_text")


def signature_lists(texts: pa.Array) -> pa.Array:
    """The signatures of each text as a list; empty for a text without characters, or null."""
    return pa.array([s.astype(np.int64) for s in signatures(texts)], pa.list_(pa.int64()))


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``id, size, level, guest, signature, met``: where sets meet that may be alike.

    Of two alike sets the longer has at most 100 / ``percent`` times the other's length, so their
    levels are the same or follow each other; each set is also a guest at the next level.  Ordered
    from the rarest signature on, alike sets share one of their first.
    """
    each = sets.select("id", "size", F.explode("signatures").alias("signature"))
    shared = each.groupBy("signature").agg(F.count("*").alias("n")).filter("n > 1")
    of_set = Window.partitionBy("id")
    alone = F.col("size") - F.count("*").over(of_set)  # signatures that no other set has come first
    at = alone + F.row_number().over(of_set.orderBy("n", "signature"))
    first = F.expr(f"size - (size * {percent} + 99) div 100 + 1")
    rare = each.join(shared, "signature").withColumn("at", at).filter(F.col("at") <= first)
    level = F.floor(F.log("size") / -math.log(percent / 100) + 1e-9)
    placed = rare.select("id", "size", "signature", F.posexplode(F.array(level, level + 1)).alias("guest", "level"))
    placed = placed.withColumn("guest", F.col("guest") == 1)
    several = placed.groupBy("level", "signature").agg(F.count("*").alias("met"), F.min("guest").alias("empty"))
    several = several.filter("met > 1 and not empty").drop("empty")
    return cut_lineage(placed.join(several, ["level", "signature"]), "meetings")


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_signatures, component_id`` for each row of ``docs``.

    Texts are linked if the Jaccard similarity of their signature sets is ``percent`` / 100 or more,
    ``percent`` being below 100.  ``component_id`` is the smallest ``doc_id`` of all that are reachable
    over links.  Texts without characters, and nulls, are linked with nothing.  Rows that share a
    ``doc_id`` are grouped each by its own text; a group whose rows all lack a ``doc_id`` has none.

    Equal sets count as one.  Each other set is first compared with one centre, the set that meets
    most others; after that only pairs meet that are not yet in one group, so that a large group of
    near copies is not expanded into all its pairs.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.arrow_udf(signature_lists, "array<long>")("text").alias("signatures"))
    rows = cut_lineage(rows.withColumn("id", F.xxhash64("signatures")), "signatures")
    sets = rows.filter("size(signatures) > 0").dropDuplicates(["id"])
    sets = cut_lineage(sets.select("id", "signatures", F.size("signatures").cast("long").alias("size")), "sets")
    side = lambda x: sets.select(F.col("id").alias(x), F.col("signatures").alias(f"s_{x}"), F.col("size").alias(f"n_{x}"))
    both = F.size(F.array_intersect("s_a", "s_b")).cast("long")
    alike = F.expr(f"100 * both >= {percent} * (n_a + n_b - both)")

    meetings = _meetings(sets, percent)
    rank = meetings.groupBy("id").agg(F.struct(F.sum("met").alias("met"), "id", F.first("size").alias("size")).alias("rank"))
    ranked = meetings.select("id", "level", "signature").join(rank, "id")
    top = ranked.groupBy("level", "signature").agg(F.max("rank").alias("top"))
    centred = ranked.join(top, ["level", "signature"]).filter(
        f"rank < top and 100 * least(rank.size, top.size) >= {percent} * greatest(rank.size, top.size)")
    centred = centred.groupBy(F.col("id").alias("a")).agg(F.max("top").getField("id").alias("b"))
    near = centred.join(side("a"), "a").join(side("b"), "b").withColumn("both", both)
    near = cut_lineage(near.select("a", "b", "both", F.col("n_a").alias("size"), F.array_except("s_a", "s_b").alias("own"),
                                   alike.alias("linked")), "near")
    links = near.filter("linked").select("a", "b")
    found = components(links).withColumnRenamed("node", "id")

    placed = meetings.join(near.select(F.col("a").alias("id"), F.col("b").alias("centre")), "id", "left").join(found, "id", "left")
    placed = placed.select("id", "size", "level", "guest", "signature", F.coalesce("component", "id").alias("c"),
                           F.coalesce("centre", "id").alias("centre"))
    apart = F.expr("x.level = y.level and x.signature = y.signature and x.c < y.c and x.centre != y.centre and "
                   f"not (x.guest and y.guest) and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)")
    rest = placed.alias("x").join(placed.alias("y"), apart).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    rest = rest.unionByName(around_centres(near.drop("linked"), found.withColumnRenamed("id", "node"), percent)).distinct()
    more = rest.join(side("a"), "a").join(side("b"), "b").withColumn("both", both).filter(alike).select("a", "b")
    found = components(links.unionByName(more)).withColumnRenamed("node", "id")

    grouped = rows.select("doc_id", "id", F.size("signatures").cast("long").alias("n_signatures")).join(found, "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component").select(
        "doc_id", "n_signatures", F.when(F.col("n_signatures") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
