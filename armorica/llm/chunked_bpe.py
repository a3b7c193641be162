"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding.

A text of at most one chunk is encoded where it lies.  A longer one is dealt out over the cluster:
its overlapping chunks are pre-tokenised in parallel, neighbours are stitched at the first
pre-token boundary that both found in their overlap, and the pieces between these boundaries are
encoded in parallel.  The result equals that of the whole text, because pre-tokenisation looks only
ahead: from a common boundary on, two scans agree.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 512
_MARGIN = 4  # a chunk's last characters, where a boundary may depend on what follows


@lru_cache(maxsize=4)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _encode(texts: pa.Array, ranks: str) -> pa.Array:
    encode = encoding(ranks).encode_ordinary
    return pa.array((np.array(encode(t.as_py() or ""), dtype="<u4").tobytes() for t in texts), pa.binary())


def _boundaries(chunks: pa.Array, chunk: int, overlap: int) -> pa.Array:
    """Pre-token boundaries in the overlaps with the chunk before and the chunk after.

    Both count from the overlap's start.  Boundaries after white space are left out: a piece that
    ended there would join white space that the whole text splits.
    """
    split, rows = regex.compile(PATTERN), []
    for text in chunks.to_pylist():
        ends = [0, *(m.end() for m in split.finditer(text))]
        ends = [e for e in ends if (e <= overlap or e >= chunk) and not (e and text[e - 1].isspace())]
        known = len(text) - _MARGIN
        rows.append({"head": [e for e in ends if e <= min(overlap, known)],
                     "tail": [e - chunk for e in ends if chunk <= e <= known]})
    return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))


def _encode_long(texts: DataFrame, ranks: str, chunk: int, overlap: int) -> DataFrame:
    """``key, ids`` for ``texts(key, text)``, each longer than a chunk."""
    def boundaries(chunks: pa.Array) -> pa.Array:
        return _boundaries(chunks, chunk, overlap)

    def encode(pieces: pa.Array) -> pa.Array:
        return _encode(pieces, ranks)

    def join(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(p) for p in parts.to_pylist()], pa.binary())

    chunks = texts.select("key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int")),
        lambda i: F.substring("text", i * chunk + 1, F.lit(chunk + overlap)))).alias("pos", "part"))
    chunks = chunks.repartition("key", "pos").withColumn(
        "found", F.arrow_udf(boundaries, "head array<int>, tail array<int>")("part"))
    by_text = Window.partitionBy("key").orderBy("pos")
    common = F.array_min(F.array_intersect(F.lag("found.tail").over(by_text), F.col("found.head")))
    cuts = chunks.withColumn("cut", F.when(F.col("pos") == 0, 0).otherwise(common))
    # After a chunk that shares no boundary with the one before, the rest of the text is one piece.
    cuts = cuts.withColumn("cut", F.when(F.min(F.col("cut").isNotNull()).over(by_text), F.col("cut")))
    begin, end = F.coalesce("cut", F.lit(0)), F.lit(chunk) + F.coalesce(F.lead("cut").over(by_text), F.lit(0))
    pieces = cuts.select("key", "pos", F.count("cut").over(by_text).alias("piece"),
                         F.substring("part", begin + 1, end - begin).alias("part"))
    pieces = pieces.repartition("key", "piece").groupBy("key", "piece").agg(
        F.array_sort(F.collect_list(F.struct("pos", "part"))).alias("parts"))
    encoded = pieces.select("key", "piece", F.arrow_udf(encode, "binary")(F.array_join("parts.part", "")).alias("ids"))
    whole = encoded.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    return whole.select("key", F.arrow_udf(join, "binary")("parts.ids").alias("ids"))


def with_token_ids(docs: DataFrame, ranks: str, column: str = "token_ids", chunk: int = CHUNK,
                   overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the token ids of each whole ``text``, as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of the vocabulary's rank file, which every worker can read.  A null text
    has no tokens, like an empty one.  A column that is already named ``column`` is replaced.
    Repeated rows stay; of equal long texts only one is encoded.
    """
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, ranks)

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != column.lower()]
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.filter(~long).select(*others, F.arrow_udf(encode, "binary")("text").alias(column))
    keyed = docs.filter(long).select(F.struct(*others).alias("row"), F.sha2("text", 256).alias("key"))
    texts = keyed.select("key", "row.text").dropDuplicates(["key"])
    encoded = _encode_long(texts, ranks, chunk, overlap)
    return short.unionByName(keyed.join(encoded, "key").select("row.*", F.col("ids").alias(column)))


def with_decoded(docs: DataFrame, ranks: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids in column ``ids`` stand for, one after the other."""
    def decode(values: pa.Array) -> pa.Array:
        table = encoding(ranks)
        return pa.array((table.decode_bytes(np.frombuffer(v.as_py() or b"", dtype="<u4").tolist()) for v in values),
                        pa.binary())

    return docs.withColumn(column, F.arrow_udf(decode, "binary")(ids))
