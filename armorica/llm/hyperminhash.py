"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

Each document's set of shingles gets 128 registers.  A register keeps the smallest hash that fell
to it as a count of leading zeros and ten mantissa bits.  Groups of four registers are the bands:
documents that share a band are candidates, the share of equal registers (less what equals by
chance) estimates their similarity, and the full shingle sets confirm each link.

Candidates are never expanded into all pairs of a band's group.  Equal sets count as one.  First
each set is compared with one centre, the document of its groups that meets most others; this joins
groups of copies whatever their size.  Documents of one centre that remain apart can only be linked
if they share shingles that the centre lacks, or if both lie almost whole within the centre; so only
such pairs meet.  Documents of different centres meet by their sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armorica.llm.components import components
from armorica.llm.words import blocks, mix, word_hashes
from armorica.session import cut_lineage

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
ROUNDS = 3

_PLACE = "linked boolean, both long, size long, own array<long>"
_NONE = np.uint64(2**64 - 1)
_SKETCH = "n_shingles long, sum long, twist long, registers binary, bands array<long>, low0 long, low1 long"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    hashes, offsets = word_hashes(texts)
    n = np.diff(offsets)
    counts = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    ends = np.cumsum(counts)
    at = np.arange(counts.sum()) + np.repeat(offsets[:-1] - (ends - counts), counts)
    last = np.repeat(offsets[1:], counts)
    hashes = np.append(hashes, np.zeros(words, dtype=np.uint64))
    values = np.zeros(len(at), dtype=np.uint64)
    for j in range(words):
        factor = mix(np.array([2 * j + 1], dtype=np.uint64)) | np.uint64(1)
        values += np.where(at + j < last, hashes[at + j], np.uint64(j)) * factor
    return [_distinct(v) for v in np.split(mix(values), ends[:-1])]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(values[1:] != values[:-1], True)] if len(values) else values


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash in each register, by rounds: a later round fills only empty registers.

    In the last round every shingle falls to every register, so that small sets fill all of them.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    least = np.full(len(sets) * REGISTERS, _NONE)
    for r in range(ROUNDS):
        h = mix(values + np.uint64(r + 1))
        found = np.full(len(least), _NONE)
        np.minimum.at(found, owner * REGISTERS + (h % np.uint64(REGISTERS)).astype(np.int64), h)
        least = np.where(least == _NONE, found, least)
        open_ = (least.reshape(-1, REGISTERS) == _NONE).any(axis=1)[owner]
        owner, values = owner[open_], values[open_]
    least = least.reshape(-1, REGISTERS)
    seeds = mix(np.arange(1000, 1000 + REGISTERS, dtype=np.uint64))
    for i in np.unique(owner):
        empty = np.flatnonzero(least[i] == _NONE)
        for part in np.array_split(sets[i], len(sets[i]) // 4096 + 1):
            least[i, empty] = np.minimum(least[i, empty], mix(part[None, :] ^ seeds[empty, None]).min(axis=1))
    return least


def _compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of each register in 16 bits."""
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).clip(0, 62).astype(np.uint64)
    mantissa = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def _sketch_texts(texts: pa.Array, words: int) -> pa.Array:
    parts = []
    for block in blocks(texts):
        sets = shingle_sets(block, words)
        registers = _compress(_registers(sets))
        n = np.array([len(s) for s in sets])
        bands = registers.view(np.uint64)
        bands = mix(bands + mix(np.arange(bands.shape[1], dtype=np.uint64))[None, :])[n > 0]
        low = np.packbits((registers & 1).astype(bool), axis=1).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, bands.shape[1], 0))]).astype(np.int32)
        parts.append(pa.StructArray.from_arrays([
            pa.array(n, pa.int64()),
            pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
            pa.array(np.array([mix(s + np.uint64(7)).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
            pa.array([r.tobytes() for r in registers], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
            pa.array(low[:, 0]), pa.array(low[:, 1]),
        ], ["n_shingles", "sum", "twist", "registers", "bands", "low0", "low1"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def chance_match(load_a: np.ndarray, load_b: np.ndarray) -> np.ndarray:
    """Chance that registers holding the minima of unrelated sets are equal; load: shingles per register."""
    edge = 2.0 ** -np.arange(1, 64)
    share = [np.exp(-np.outer(x, edge)) - np.exp(-np.outer(x, 2 * edge)) for x in (load_a, load_b)]
    return (share[0] * share[1]).sum(axis=1) / 2**MANTISSA_BITS


def estimate(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    """Jaccard similarity by the share of equal registers, corrected for equality by chance."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for v in (a, b))
    chance = chance_match(*(v.to_numpy(zero_copy_only=False) / REGISTERS for v in (n_a, n_b)))
    return pa.array(((x == y).mean(axis=1) - chance) / (1 - chance))


def linked(a: pa.Array, b: pa.Array, words: int, percent: int) -> pa.Array:
    """Whether the full shingle sets of two texts reach the similarity."""
    out = []
    for x, y in zip(blocks(a, 1 << 22), _same_slices(a, b), strict=True):
        for s, t in zip(shingle_sets(x, words), shingle_sets(y, words), strict=True):
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(s) + len(t) - both))
    return pa.array(out, pa.bool_())


def _same_slices(a: pa.Array, b: pa.Array):
    at = 0
    for x in blocks(a, 1 << 22):
        yield b.slice(at, len(x))
        at += len(x)


def _against_centre(a: pa.Array, b: pa.Array, words: int, percent: int) -> pa.Array:
    """How the set of each text in ``a`` lies to its centre's in ``b``.

    ``both`` counts the shingles that they share, and ``own`` has those that b lacks.
    """
    rows = []
    for x, y in zip(blocks(a, 1 << 22), _same_slices(a, b), strict=True):
        for s, t in zip(shingle_sets(x, words), shingle_sets(y, words), strict=True):
            own = np.setdiff1d(s, t, assume_unique=True)
            both = len(s) - len(own)
            rows.append({"linked": both > 0 and 100 * both >= percent * (len(s) + len(t) - both), "both": both,
                         "size": len(s), "own": own.view(np.int64)})
    return pa.array(rows, pa.struct([("linked", pa.bool_()), ("both", pa.int64()), ("size", pa.int64()),
                                     ("own", pa.list_(pa.int64()))]))


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the texts ``t_a`` and ``t_b``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.join(ids, "doc_id", "left_semi").distinct()
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"t_{x}"))
    return pairs.join(text("a"), "a").join(text("b"), "b")


def _alike(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose estimated similarity is ``least`` or more."""
    def similarity(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        return estimate(a, b, n_a, n_b)

    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("registers").alias(f"r_{x}"),
                                     F.col("n_shingles").alias(f"n_{x}"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        F.arrow_udf(similarity, "double")("r_a", "r_b", "n_a", "n_b") >= least)
    return cut_lineage(found.select("a", "b").distinct(), "candidates")


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets reach the similarity.

    Pairs go by estimate if it is five standard deviations below the asked similarity.
    """
    def link(a: pa.Array, b: pa.Array) -> pa.Array:
        return linked(a, b, words, percent)

    spread = 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    likely = _with_texts(_alike(pairs, sketches, percent / 100 - spread), docs)
    return likely.filter(F.arrow_udf(link, "boolean")("t_a", "t_b")).select("a", "b").distinct()


def around_centres(near: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` in different components that may be linked though both are near one centre.

    ``near(a, b, both, size, own)`` has for each set ``a`` its centre ``b``, how many elements they
    share, the size of ``a``, and its elements that ``b`` lacks.
    """
    near = near.join(component.withColumnRenamed("node", "a"), "a", "left").withColumn("c", F.coalesce("component", "a"))
    near = cut_lineage(near.select("a", "b", "both", "size", "own", "c"), "near")
    several = lambda rows, *by: rows.join(
        rows.groupBy(*by).agg(F.min("c").alias("x"), F.max("c").alias("y")).filter("x < y").select(*by), [*by])
    ids = [F.col("x.a").alias("a"), F.col("y.a").alias("b")]

    share = f"{percent} / {100 + percent}D"
    smallest = near.groupBy("b").agg(F.min("size").alias("least"))
    near = near.join(smallest, "b")

    # A set linked to a shares so many of a's own shingles that, the most common ones last, one of
    # the first is among them.
    needed = F.greatest(F.ceil(F.expr(f"{share} * (size + least) - 1e-6")) - F.col("both"), F.lit(1))
    own = near.select("a", "b", "c", (F.size("own") - needed + 1).alias("first"), F.explode("own").alias("shingle"))
    common = own.groupBy("b", "shingle").agg(F.count("*").alias("n"), F.min("c").alias("x"), F.max("c").alias("y"))
    own = own.join(common, ["b", "shingle"]).withColumn(
        "at", F.row_number().over(Window.partitionBy("a", "b").orderBy("n", "shingle"))).filter("at <= first and x < y")
    own = several(own.select("a", "b", "c", "shingle"), "b", "shingle")
    sharing = own.alias("x").join(own.alias("y"), F.expr("x.b = y.b and x.shingle = y.shingle and x.c < y.c")).select(*ids)

    # Without such a shingle two sets share at most what the centre shares with each.
    within = near.filter(F.expr(f"both >= {share} * (size + least) - 1e-6"))
    within = several(within.select("a", "b", "c", "both", "size"), "b")
    inside = within.alias("x").join(within.alias("y"), F.expr(
        f"x.b = y.b and x.c < y.c and least(x.both, y.both) >= {share} * (x.size + y.size) - 1e-6")).select(*ids)
    return sharing.unionByName(inside)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept`` per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents are linked if
    their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks it.

    A text without words, or null, has no shingles and no links.  Rows that share a ``doc_id`` are
    versions of one document, which has the links of each of them.  A row without a ``doc_id`` has
    no links, no component, and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sketch(texts: pa.Array) -> pa.Array:
        return _sketch_texts(texts, words)

    sketched = docs.select("doc_id", F.arrow_udf(sketch, _SKETCH)("text").alias("s")).select("doc_id", "s.*")
    sketched = cut_lineage(sketched, "sketches")

    identity = ["n_shingles", "sum", "twist"]
    full = sketched.filter("n_shingles > 0 and doc_id is not null")
    first = full.groupBy(*identity).agg(F.min("doc_id").alias("first"))
    copies = full.select("doc_id", *identity).join(first, identity).select("doc_id", "first").distinct()
    sets = full.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = cut_lineage(sets.dropDuplicates(["doc_id", *identity]), "sets")

    banded = sets.select("doc_id", "low0", "low1", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"), F.count("*").alias("met"))
    groups = cut_lineage(banded.join(shared.filter("x < y").select("band", "met"), "band"), "bands")
    same = copies.filter("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    def place(a: pa.Array, b: pa.Array) -> pa.Array:
        return _against_centre(a, b, words, percent)

    meets = groups.groupBy("doc_id").agg(F.struct(F.sum("met").alias("met"), (-F.col("doc_id")).alias("less")).alias("rank"))
    ranked = groups.select("band", "doc_id").join(meets, "doc_id")
    centre = ranked.groupBy("band").agg(F.max("rank").alias("top"))
    pairs = ranked.join(centre, "band").filter("rank < top").select(F.col("doc_id").alias("a"), (-F.col("top.less")).alias("b"), "top").distinct()
    pairs = cut_lineage(pairs, "pairs")
    pairs = _alike(pairs.select("a", "b"), sets, 2 * percent / 100 - 1.2).join(pairs, ["a", "b"])
    near = _with_texts(pairs.groupBy("a").agg((-F.max("top").getField("less")).alias("b")), docs)
    near = near.select("a", "b", F.arrow_udf(place, _PLACE)("t_a", "t_b").alias("p")).select("a", "b", "p.*")
    near = cut_lineage(near, "near")
    links = near.filter("linked").select("a", "b")
    found = components(links)

    centre = near.select(F.col("a").alias("doc_id"), F.col("b").alias("centre")).distinct()
    member = groups.join(centre, "doc_id", "left").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    member = member.select("band", "doc_id", "low0", "low1", F.coalesce("component", "doc_id").alias("c"),
                           F.coalesce("centre", "doc_id").alias("centre"))
    split = member.groupBy("band").agg(F.min("c").alias("x"), F.max("c").alias("y"), F.min("centre").alias("v"), F.max("centre").alias("w"))
    member = cut_lineage(member.join(split.filter("x < y and v < w").select("band"), "band"), "bands")
    # One bit of each register: unrelated sets differ in half of them, linked ones in few.
    unlike = (1 - percent / 100) / 2
    most = int(REGISTERS * unlike + 5 * (REGISTERS * unlike * (1 - unlike)) ** 0.5)
    x, y = member.alias("x"), member.alias("y")
    differ = F.expr("bit_count(x.low0 ^ y.low0) + bit_count(x.low1 ^ y.low1)")
    rest = x.join(y, F.expr("x.band = y.band and x.c < y.c and x.centre != y.centre") & (differ <= most)).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    rest = rest.unionByName(around_centres(near, found, percent)).distinct()
    links = links.unionByName(_confirmed(rest, sets, docs, words, percent)).unionByName(same)
    found = components(links).withColumnRenamed("node", "doc_id")
    out = sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                      F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of the smallest ``doc_id``.

    Repeated rows of a kept document stay as they are.
    """
    gone = near_duplicates(docs, words, percent).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
