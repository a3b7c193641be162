"""Scores of texts by a small causal self-attention model, and by word frequencies.

The model reads subword ids.  Ids that follow alike ids form classes.  Masked attention over the ids
before predicts the class of the next one; within its class, an id's chance follows from how often it
comes after the id before it.  The chances of all next ids, a text's end among them, add up to 1.  A
word's chance is that of its ids and of another word, or the text's end, after them; it is mixed with
the word's frequency.

Ids are read in overlapping windows of 32, of which the second half is scored, so each id is scored
once and sees at least 16 positions back.  All windows of a batch go through the masked attention
together; no position sees a later one or another text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armorica.llm.chunked_bpe import encoding
from armorica.llm.words import Lexicon, blocks, mix, word_hashes
from armorica.session import batches_of, cut_lineage

STRIDE = 16
WIDTH = 8
CLASSES = 32  # the first half are of ids that begin words, and of the text's end
DIRECTIONS = 8  # of what stands before an id, and of what comes after it
END = int(mix(np.array([12345], dtype=np.uint64))[0])  # stands for the end of a text among word hashes
BY_FREQUENCY = 0.15  # share of a word's probability that comes from its frequency in all documents
BATCH = 512  # windows of one training step
ROUNDS = 4
_CACHED_WORDS = 200_000
_BLOCK_BYTES = 1 << 21
_BATCH_BYTES = 1 << 23  # of texts and ids that a task reads at once
_BLANK = re.compile(rb"\s")


def id_type(ranks: str) -> np.dtype:
    """The smallest integers that hold all ids of a vocabulary, and a text's end."""
    return np.min_scalar_type(encoding(ranks).n_vocab)


class Words(dict):
    """Subword ids of words with a blank before them."""

    def __init__(self, ranks: str) -> None:
        super().__init__()
        self._encode = encoding(ranks).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = array("i", self._encode(" " + word.decode())).tobytes()
        return ids


def subwords(text: str, ranks: str, words: Words | None = None) -> bytes:
    """Ids of a text's words, each one higher than the vocabulary's, then 0 for its end, as ``id_type``.

    Only A-Z are lower-cased.  ``words`` are kept from one text to the next.
    """
    words = Words(ranks) if words is None else words
    data, parts, at = text.encode().lower(), [], 0
    while at < len(data):  # long texts in stretches that end at a blank
        blank = _BLANK.search(data, at + _BLOCK_BYTES)
        end = blank.start() if blank else len(data)
        parts.append(b"".join(map(words.__getitem__, data[at:end].split())))
        if len(words) > _CACHED_WORDS:
            words.clear()
        at = end
    ids = np.frombuffer(b"".join(parts), dtype=np.int32)
    return np.append(ids + 1, 0).astype(id_type(ranks)).tobytes()


@dataclass
class Model:
    """Tables counted in all texts, and the weights that are learned.

    ``begins`` marks ids that begin a word or end a text.  ``unit`` maps ids to rows of the tables,
    which rarer ids share; ``alone`` is log P(id | its row).
    ``within`` is log P(row | its class, the row before), ``direct`` log P(class | the row before),
    and ``place`` says what stands around a row.
    """

    begins: np.ndarray
    unit: np.ndarray
    alone: np.ndarray
    cls: np.ndarray
    within: np.ndarray
    direct: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    out: np.ndarray

    WEIGHTS = ("query", "key", "value", "distance", "out")

    def windows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows before each id in blocks of STRIDE, the same with the block before, and which text they are of."""
        n = -(-len(ids) // STRIDE) * STRIDE
        before, text = np.full(n + STRIDE, self.unit[0], dtype=np.int32), np.full(n + STRIDE, -1, dtype=np.int32)
        before[STRIDE + 1 : STRIDE + len(ids)] = self.unit[ids[:-1]]
        text[STRIDE : STRIDE + len(ids)] = np.cumsum(ids == 0, dtype=np.int32) - (ids == 0)
        wide = lambda x: np.lib.stride_tricks.sliding_window_view(x, 2 * STRIDE)[::STRIDE]
        return before[STRIDE:].reshape(-1, STRIDE), wide(before), wide(text)

    def forward(self, now: np.ndarray, seen: np.ndarray, text: np.ndarray) -> tuple:
        """Class scores after each row of each window, and what training needs besides."""
        # Queries and keys are bounded, so that no exponential overflows.
        q = (self.place @ self.query).clip(-1.9, 1.9).take(now, axis=0)
        k = (self.place @ self.key).clip(-1.9, 1.9).take(seen, axis=0)
        v = (self.place @ self.value).take(seen, axis=0)
        a = np.matmul(q, np.ascontiguousarray(k.transpose(0, 2, 1)))
        a += np.where(_BACK >= 0, self.distance[_BACK], np.float32(-1e9))
        np.exp(a, out=a)
        several = np.flatnonzero(text[:, 0] != text[:, -1])
        a[several] *= text[several, None, :] == text[several, STRIDE:, None]
        a /= (a.reshape(-1, 2 * STRIDE) @ np.ones(2 * STRIDE, dtype=a.dtype)).reshape(*now.shape, 1) + np.float32(1e-30)
        mixed = np.matmul(a, v)
        z = (mixed.reshape(-1, WIDTH) @ self.out).reshape(*now.shape, CLASSES)
        z += self.direct.take(now, axis=0)
        return z, a, mixed, q, k, v

    def flat(self) -> np.ndarray:
        """All learned weights in one row."""
        return np.concatenate([getattr(self, k).ravel() for k in self.WEIGHTS]).astype(np.float64)

    def with_flat(self, flat: np.ndarray) -> Model:
        """This model with other weights, in the order of ``flat``."""
        ends = np.cumsum([getattr(self, k).size for k in self.WEIGHTS])
        parts = zip(self.WEIGHTS, np.split(flat.astype(np.float32), ends[:-1]), strict=True)
        return replace(self, **{k: x.reshape(getattr(self, k).shape) for k, x in parts})

    def log_chances(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each id, and of any id that begins a word: the log probability, given all before it in its text.

        Every text ends with id 0.
        """
        now, seen, text = self.windows(ids)
        rows = self.unit[ids]
        logs, begin = np.empty(len(ids)), np.empty(len(ids))
        for i in range(0, len(now), BATCH):
            z = self.forward(now[i : i + BATCH], seen[i : i + BATCH], text[i : i + BATCH])[0].reshape(-1, CLASSES)
            part = slice(i * STRIDE, min(i * STRIDE + len(z), len(ids)))
            row, z = rows[part], z[: part.stop - part.start]
            asked = z[np.arange(len(z)), self.cls[row]]
            np.exp(z, out=z)
            total = np.log(z @ np.ones(CLASSES, dtype=z.dtype))
            begin[part] = np.log(z @ (np.arange(CLASSES) < CLASSES // 2).astype(z.dtype)) - total
            logs[part] = asked - total + self.within[now[i : i + BATCH].ravel()[: len(z)], row] + self.alone[ids[part]]
        return logs, begin

    def log10(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each word, given all before it, and where each text's end lies among them."""
        if not len(ids):
            return np.zeros(0), np.zeros(0, np.int64)
        logs, begin = self.log_chances(ids)
        first = np.flatnonzero(self.begins[ids])
        ends = ids[first] == 0
        another = np.where(ends, 0.0, np.append(begin[first[1:]], 0.0))  # nothing follows a text's end
        return (np.add.reduceat(logs, first) - begin[first] + another) / np.log(10), np.flatnonzero(ends)


_BACK = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)[None, :]  # how far back a key lies


def _id_counts(batches: Iterator[pa.RecordBatch], kind: np.dtype, size: int) -> Iterator[pa.RecordBatch]:
    """``at, n``: how often each id stands in a partition's texts."""
    counts = np.zeros(size, dtype=np.int64)
    for ids in _gathered(batches, kind):
        counts += np.bincount(ids, minlength=size)
    yield _filled(counts)


def _pair_counts(batches: Iterator[pa.RecordBatch], kind: np.dtype, unit: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """``at, n``: how often each row follows each other one; a text's first id follows an end."""
    counts = np.zeros(size**2, dtype=np.int64)
    for ids in _gathered(batches, kind):
        stream = unit[np.append(np.int32(0), ids)].astype(np.int64)
        counts += np.bincount(stream[:-1] * size + stream[1:], minlength=size**2)
    yield _filled(counts)


def _filled(counts: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(counts)
    return pa.record_batch([pa.array(at), pa.array(counts[at])], ["at", "n"])


def _summed(texts: DataFrame, count: Callable, size: int) -> np.ndarray:
    """The counts of all partitions, added up, as an array of ``size``."""
    rows = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, dtype=np.int64)
    out[rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    return out


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the subword ids of each ``text`` as ``ids``, and the training round that it belongs to."""
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(ranks)  # of one task, so that a worker's later tasks have the memory
        for texts in batches:
            yield pa.array((subwords(t.as_py() or "", ranks, words) for t in texts), pa.binary())

    return docs.withColumns({"ids": F.arrow_udf(cut, "binary")("text"), "round": F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).cast("int")})


def train(texts: DataFrame, ranks: str, units: int = 1500, least_steps: int = 350, seed: int = 3) -> Model:
    """Fit the model to all ``ids`` of ``texts``, which ``encoded`` describes.

    Ids, and which follow which, are counted in all texts; rarer ids than the first ``units`` are
    counted together.  Each text then takes part in one of ROUNDS rounds, and every window of it in a
    step by Adam.  In a round the partitions learn on their own from the same weights; the new weights
    are the mean of theirs, by how much each read.  A small corpus is read several times, for about
    ``least_steps`` steps.
    """
    tokens = encoding(ranks)
    size, kind = tokens.n_vocab + 1, id_type(ranks)
    begins = np.array([True, *(tokens.decode_single_token_bytes(i).startswith(b" ") for i in range(size - 1))])
    seen = _summed(texts.select("ids"), lambda batches: _id_counts(batches, kind, size), size)
    model = _counted(seen, begins, units, lambda unit: _summed(
        texts.select("ids"), lambda batches: _pair_counts(batches, kind, unit, units + 2), (units + 2) ** 2), seed)
    steps = int(seen.sum()) // (STRIDE * BATCH)
    passes = -(-least_steps // max(steps, ROUNDS))
    tasks = max(1, steps * passes // ROUNDS // 50)  # too few steps between two means would teach little
    for i in range(ROUNDS if seen.any() else 0):
        rate = 0.02 * min(1.0, 2 * (1 - (i + 0.5) / ROUNDS))
        shared = texts.sparkSession.sparkContext.broadcast(replace(model, within=None, alone=None, begins=None))

        def study(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            weights, n = fit(shared.value, _gathered(batches, kind), rate, passes, seed)
            if n:
                yield pa.record_batch([pa.array([weights]), pa.array([n], pa.int64())], ["weights", "n"])

        learned = texts.filter(F.col("round") == i).select("ids").coalesce(tasks).mapInArrow(study, "weights array<double>, n long")
        at = learned.select("n", F.posexplode("weights").alias("at", "x")).groupBy("at")
        rows = at.agg((F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("x")).toArrow()
        flat = model.flat()
        flat[rows.column("at").to_numpy()] = rows.column("x").to_numpy()
        model = model.with_flat(flat)
    return model


def _counted(seen: np.ndarray, begins: np.ndarray, units: int, pairs_of: Callable[[np.ndarray], np.ndarray], seed: int) -> Model:
    """A model with the tables that follow from counts, and random weights."""
    counts = seen + 0.1
    order = np.argsort(-counts, kind="stable")
    unit = np.where(begins, units, units + 1).astype(np.int32)
    unit[order[:units]] = np.arange(units)
    units += 2
    first = np.append(begins[order[: units - 2]], [True, False])
    pairs = pairs_of(unit).reshape(units, units)
    of_row = np.bincount(unit, weights=counts, minlength=units)
    place, cls = _around(pairs, of_row, first)
    member = np.zeros((units, CLASSES))
    member[np.arange(units), cls] = 1
    of_class = of_row @ member
    follow = pairs @ member
    within = (pairs + 10 * of_row / of_class[cls]) / (follow + 10)[:, cls]
    direct = (follow + 5 * of_class / of_class.sum()) / (follow.sum(axis=1, keepdims=True) + 5)
    draw = np.random.default_rng(seed)
    w = {k: draw.normal(0, 0.3, (place.shape[1], WIDTH)) for k in ("query", "key", "value")}
    w |= {"distance": np.zeros(2 * STRIDE), "out": draw.normal(0, 0.1, (WIDTH, CLASSES)), "place": place,
          "within": np.log(within), "direct": np.log(np.maximum(direct, 1e-12)), "alone": np.log(counts / of_row[unit])}
    return Model(begins=begins, unit=unit, cls=cls, **{k: v.astype(np.float32) for k, v in w.items()})


def _gathered(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[np.ndarray]:
    """The ids of all batches in stretches of about _BLOCK_BYTES, so that few steps have few windows and memory is bounded."""
    held, size = [], 0
    for batch in batches:
        for ids in batch.column(0):
            held.append(ids.as_buffer())
            size += held[-1].size
            if size >= _BLOCK_BYTES:
                yield np.frombuffer(b"".join(held), dtype=kind)
                held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), dtype=kind)


def fit(model: Model, parts: Iterable[np.ndarray], rate: float, passes: int, seed: int) -> tuple[np.ndarray, int]:
    """All weights after steps by Adam over every window of the texts, and how many ids were read."""
    w = {k: getattr(model, k).copy() for k in Model.WEIGHTS}
    model = replace(model, **w)
    m, s = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    draw, step, read = np.random.default_rng(seed), 0, 0
    for ids in parts:
        read += len(ids)
        now, seen, text = model.windows(ids)
        target = np.append(model.cls[model.unit[ids]], np.zeros(now.size - len(ids), dtype=np.int64)).reshape(now.shape)
        real = (np.arange(now.size) < len(ids)).reshape(now.shape)
        for b in chain.from_iterable(np.array_split(draw.permutation(len(now)), -(-len(now) // BATCH)) for _ in range(passes)):
            step += 1
            z, a, mixed, q, k, v = model.forward(now[b], seen[b], text[b])
            dz = np.exp(z, out=z).reshape(-1, CLASSES)
            dz /= dz @ np.ones((CLASSES, 1), dtype=dz.dtype)
            dz[np.arange(len(dz)), target[b].ravel()] -= 1
            dz *= (real[b].reshape(-1, 1) / real[b].sum()).astype(np.float32)
            dmixed = (dz @ w["out"].T).reshape(mixed.shape)
            da = np.matmul(dmixed, np.ascontiguousarray(v.transpose(0, 2, 1)))
            da -= np.einsum("nsw,nsw->ns", dmixed, mixed)[..., None]
            ds = np.multiply(a, da, out=da)
            inputs, before = (model.place.take(at[b].ravel(), axis=0).T for at in (now, seen))
            dkey, dvalue = (before @ np.matmul(x.transpose(0, 2, 1), y).reshape(-1, WIDTH) for x, y in ((ds, q), (a, dmixed)))
            g = {"out": mixed.reshape(-1, WIDTH).T @ dz,
                 "distance": np.bincount(_BACK.clip(0).ravel(), weights=ds.sum(axis=0).ravel(), minlength=2 * STRIDE),
                 "query": inputs @ np.matmul(ds, k).reshape(-1, WIDTH),
                 "key": dkey, "value": dvalue}
            for name in Model.WEIGHTS:
                m[name] += np.float32(0.1) * (g[name].astype(np.float32) - m[name])
                s[name] += np.float32(0.01) * (g[name].astype(np.float32) ** 2 - s[name])
                w[name] -= np.float32(rate / (1 - 0.9**step)) * m[name] / (np.sqrt(s[name] / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return model.flat(), read


def _around(pairs: np.ndarray, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each row lies by what comes before and after it, and classes of rows that follow alike ones.

    Both follow from the main directions of how much more often than by chance one row follows another.
    Rows of ids that begin words, marked by ``first``, have classes of their own.
    """
    pairs = pairs + 1e-3
    expected = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0, keepdims=True) / pairs.sum()
    after, strength, before = np.linalg.svd(np.log1p(pairs / expected), full_matrices=False)
    sides = np.concatenate([after[:, :DIRECTIONS], before[:DIRECTIONS].T], axis=1)
    place = np.append(sides / (sides.std(axis=0) + 1e-9), np.ones((len(sides), 1)), axis=1)
    near_to, cls = before[:24].T * strength[:24], np.empty(len(sides), dtype=np.int64)
    for kind, lowest in ((first, 0), (~first, CLASSES // 2)):
        cls[kind] = lowest + _groups(near_to[kind], counts[kind], CLASSES // 2)
    return place.clip(-4, 4), cls


def _groups(places: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Groups of places that are near each other, by k-means from the first ``n``, the most frequent ones."""
    centres = places[:n].copy()
    for _ in range(25):
        near = ((places**2).sum(axis=1)[:, None] - 2 * places @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        for c in np.unique(near):
            centres[c] = np.average(places[near == c], axis=0, weights=counts[near == c])
    return near


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n`` of stretches of texts, with ``END`` for each text's end."""
    for batch in batches:
        for texts in blocks(batch.column(0), 1 << 23):
            word, n = np.unique(word_hashes(texts)[0], return_counts=True)
            word, n = np.append(word, np.uint64(END)), np.append(n, len(texts))
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])


def score_texts(docs: DataFrame, held_out: Column, ranks: str, frequent: int = 100_000) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``base_score`` is the log10 probability of a text's words, and its end, by their counts in all
    documents that are not ``held_out``, each count raised by one.  ``score`` is that by the
    attention model, trained on all of them, mixed with the words' frequencies.

    A null text is an empty one: it has only an end.  Repeated rows count, and are scored, each.
    Counts of the ``frequent`` most frequent words go to every task; those of all others meet the
    texts' words by a join.
    """
    with batches_of(docs.sparkSession, _BATCH_BYTES):
        return _scored(docs, held_out, ranks, frequent)


def _scored(docs: DataFrame, held_out: Column, ranks: str, frequent: int) -> DataFrame:
    """What ``score_texts`` returns; all that runs in Python has run by then."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    docs = cut_lineage(encoded(docs, ranks), "ids")
    training = docs.filter("not held_out")
    counts = training.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))
    counts = cut_lineage(counts, "counts")
    end = F.col("word") == int(np.uint64(END).view(np.int64))
    total, distinct, end_count = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(end, F.col("c"))), F.lit(0))).first()
    top = counts.orderBy(F.desc("c"), "word").limit(frequent).toArrow()
    common = docs.sparkSession.sparkContext.broadcast(
        (top.column("word").to_numpy().view(np.uint64), top.column("c").to_numpy().astype(np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(train(training, ranks))

    kind = id_type(ranks)

    def score(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = Lexicon(*common.value)
        for batch, ids in texts:
            rows, rare_words, done = [], [], 0
            for part in blocks(batch, 1 << 20):
                hashes, offsets = word_hashes(part)
                text = np.repeat(np.arange(len(part)), np.diff(offsets))
                at, c = known.find(hashes)
                rare = np.ones(len(hashes), dtype=bool)
                rare[at] = False
                each, ends = shared.value.log10(np.frombuffer(b"".join(ids.slice(done, len(part)).to_pylist()), kind))
                done += len(part)
                place = np.arange(len(hashes)) + text  # a text's end stands between its words and the next one's
                rare_words.append((hashes[rare].view(np.int64), each[place[rare]]))
                often = np.zeros(len(each))
                often[place[at]], often[ends] = c / max(total, 1), end_count / max(total, 1)
                each = np.log10((1 - BY_FREQUENCY) * 10**each + BY_FREQUENCY * often + 1e-300)
                rows.append((np.diff(offsets) + 1, np.bincount(text[at], minlength=len(part)),
                             np.bincount(text[at], weights=np.log10(c + 1.0), minlength=len(part)),
                             np.diff(np.cumsum(each)[ends], prepend=0), np.bincount(text[rare], minlength=len(part))))
            n, found, logs, scores, n_rare = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else [np.zeros(0)] * 5
            word, own = (np.concatenate(x) for x in zip(*rare_words, strict=True)) if rows else (np.zeros(0, np.int64), np.zeros(0))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)).astype(np.int32)),
                                             pa.StructArray.from_arrays([pa.array(word), pa.array(own)], ["word", "own"]))
            yield pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(found.astype(np.int64)), pa.array(logs), pa.array(scores), lists],
                                             ["n_tokens", "found", "logs", "score", "rare"])

    read = "n_tokens long, found long, logs double, score double, rare array<struct<word:long,own:double>>"
    scored = cut_lineage(docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"),
                                     F.arrow_udf(score, read)("text", "ids").alias("s")), "scores")
    # A rarer word was scored as one that is never met; its frequency raises that.
    alone = (1 - BY_FREQUENCY) * F.pow(F.lit(10.0), F.col("own")) + F.lit(1e-300)
    raised = F.log10(alone + BY_FREQUENCY * F.col("c") / F.lit(float(max(total, 1)))) - F.log10(alone)
    rare = scored.select("row", F.explode("s.rare").alias("r")).select("row", "r.word", "r.own")
    met = rare.join(counts, "word").groupBy("row").agg(
        F.count("*").alias("rare_n"), F.sum(F.log10(F.col("c") + 1)).alias("rare_logs"), F.sum(raised).alias("raised"))
    base = (F.col("s.logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.log10(F.lit(end_count + 1.0))
            - F.col("s.n_tokens") * F.log10(F.lit(float(total + distinct + 1))))
    return scored.join(met, "row", "left").select(
        "doc_id", "held_out", "s.n_tokens",
        (F.col("s.found") + F.coalesce("rare_n", F.lit(0)) + F.lit(int(end_count > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("s.score") + F.coalesce("raised", F.lit(0.0))).alias("score"))
