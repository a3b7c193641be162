"""Secrets in texts: known forms by pattern, others by a small character convolutional network.

The patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  The
network, written in numpy, reads every other candidate (a run of key characters) with the characters around it.  It learns from labelled findings; its scores are calibrated on findings
that it did not learn from, and its threshold is the highest one that keeps the asked recall there.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armorica.session import cut_lineage

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.@-]{12,}")
KINDS = ("assign", "access", "hex", "network")

AROUND, INSIDE = 16, 48  # characters read around a candidate, and of it at a time
FILTERS, WIDTH = 24, 4
ROUNDS = 4
_CODES = 96  # printable characters, then the same ones outside the candidate
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of a candidate and its surroundings, in as many windows as it needs."""
    out = []
    for at in range(start, end, INSIDE):
        stop = min(at + INSIDE, end)
        part = text[max(0, at - AROUND) : at].rjust(AROUND) + text[at:stop].ljust(INSIDE) + text[stop : stop + AROUND].ljust(AROUND)
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        codes = np.where((codes >= 32) & (codes < 127), codes - 32, _CODES - 1)
        outside = np.ones(len(part), dtype=np.int64)
        outside[AROUND : AROUND + stop - at] = 0
        out.append(codes + outside * _CODES)
    return out


@dataclass
class Network:
    """Filters over characters, the largest answer of each filter, and a weighted sum of these."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _answers(self, codes: np.ndarray) -> np.ndarray:
        n = codes.shape[1] - WIDTH + 1
        return sum(self.filters[k][codes[:, k : k + n]] for k in range(WIDTH)) + self.bias

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        answers = self._answers(codes)
        at = answers.argmax(axis=1)
        return np.maximum(np.take_along_axis(answers, at[:, None], axis=1)[:, 0], 0), at

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._pooled(codes[i : i + 1024])[0] for i in range(0, len(codes), 1024)]
        pooled = np.concatenate(parts) if parts else np.zeros((0, FILTERS))
        return pooled @ self.weights[1:] + self.weights[0]

    def chance(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.logits(codes) + self.shift).clip(-50, 50)))


def _start(seed: int) -> Network:
    draw = np.random.default_rng(seed)
    return Network(filters=draw.normal(0, 0.1, (WIDTH, 2 * _CODES, FILTERS)), bias=np.zeros(FILTERS),
                   weights=draw.normal(0, 0.1, FILTERS + 1))


def fit(network: Network, codes: np.ndarray, labels: np.ndarray, least_steps: int = 0, seed: int = 1) -> Network:
    """The network after steps by Adam in which every finding takes part, as many of each kind in each step.

    In half of the examples the surroundings are blanked, so that the network must also know a
    secret by its own characters.
    """
    draw = np.random.default_rng(seed)
    p = {"filters": network.filters.copy(), "bias": network.bias.copy(), "weights": network.weights.copy()}
    groups = [np.flatnonzero(labels == y) for y in (0, 1)]
    steps = max(least_steps, *(-(-len(g) // 32) for g in groups))
    turns = [np.concatenate([draw.permutation(g) for _ in range(-(-steps * 32 // len(g)))]) for g in groups]
    m, v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.concatenate([t[32 * (step - 1) : 32 * step] for t in turns])
        x, y = codes[rows].astype(np.int64), labels[rows]
        x[::2] = np.where(x[::2] >= _CODES, _CODES, x[::2])
        net = Network(**p)
        pooled, at = net._pooled(x)
        off = (1 / (1 + np.exp(-(pooled @ p["weights"][1:] + p["weights"][0]))) - y) / len(y)
        back = off[:, None] * p["weights"][1:] * (pooled > 0)
        g = {"filters": np.zeros_like(p["filters"]), "bias": back.sum(axis=0),
             "weights": np.append(off.sum(), off @ pooled)}
        for k in range(WIDTH):
            np.add.at(g["filters"][k], (np.take_along_axis(x, at + k, axis=1), np.arange(FILTERS)), back)
        for k in p:
            g[k] = g[k] + 1e-4 * p[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g[k], 0.99 * v[k] + 0.01 * g[k] ** 2
            p[k] = p[k] - 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return Network(**p)


def calibrated(net: Network, z: np.ndarray, y: np.ndarray, n: np.ndarray, recall: float) -> Network:
    """The network with a logistic curve through its scores ``z``, each met ``n`` times, and a threshold."""
    a, b = 1.0, 0.0
    mean = lambda x: np.average(x, weights=n)
    spread = max(mean((z - mean(z)) ** 2), 1)
    for _ in range(200):
        q = 1 / (1 + np.exp(-(a * z + b).clip(-50, 50)))
        a, b = a - 0.5 * (mean((q - y) * z) / spread + 1e-3 * a), b - 0.5 * mean(q - y)
    chance = 1 / (1 + np.exp(-(a * z[y == 1] + b).clip(-50, 50)))
    order = np.argsort(-chance, kind="stable")
    kept = np.cumsum(n[y == 1][order])
    lowest = order[np.searchsorted(kept, recall * kept[-1])]
    return replace(net, slope=a, shift=b, threshold=float(chance[lowest]))


def train(codes: np.ndarray, labels: np.ndarray, recall: float = 0.98, steps: int = 600, seed: int = 1) -> Network:
    """Fit the filters in at least ``steps`` steps; hold out a quarter for calibration and the threshold.

    Without findings of both kinds the network finds nothing.
    """
    labels = np.asarray(labels, dtype=float)
    held = np.arange(len(labels)) % 4 == 3
    if min(labels[~held].sum(), (1 - labels[~held]).sum(), labels[held].sum(), (1 - labels[held]).sum()) < 1:
        return replace(_start(seed), threshold=2.0)
    net = fit(_start(seed), codes[~held], labels[~held], steps, seed)
    return calibrated(net, net.logits(codes[held]), labels[held], np.ones(held.sum()), recall)


def findings(texts: pa.Array) -> pa.Array:
    """Labelled findings of each text: the windows of its candidates, 1 where a pattern knows them."""
    out = []
    for text in texts.to_pylist():
        known = known_spans(text or "")
        rows = []
        for start, end in candidates(text or ""):
            for at, w in zip(range(start, end, INSIDE), windows(text, start, end), strict=True):
                label = any(s < min(at + INSIDE, end) and at < e for s, e, _ in known)
                rows.append({"codes": w.astype(np.uint8).tobytes(), "label": int(label)})
        out.append(rows)
    return pa.array(out, pa.list_(pa.struct([("codes", pa.binary()), ("label", pa.int32())])))


def _arrays(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels of findings, in an order that does not depend on how they were dealt."""
    found = found.sort_by([("codes", "ascending"), ("label", "ascending")])
    codes = np.frombuffer(b"".join(found.column("codes").to_pylist()), dtype=np.uint8).reshape(-1, INSIDE + 2 * AROUND)
    order = np.random.default_rng(0).permutation(len(codes))
    return codes[order].astype(np.int64), found.column("label").to_numpy()[order].astype(float)


def _study(network: Network, seed: int) -> Callable[[pa.Table], pa.Table]:
    """What the network's weights become in one share of the findings, as ``at, x``."""
    def study(part: pa.Table) -> pa.Table:
        new = fit(network, *_arrays(part), least_steps=150, seed=seed)
        x = np.concatenate([new.filters.ravel(), new.bias, new.weights])
        # Whole numbers, whose sum does not depend on their order.
        return pa.table({"at": np.arange(len(x), dtype=np.int32), "x": np.round(x * 2.0**32).astype(np.int64)})

    return study


def learn(docs: DataFrame, share: int = 20_000, recall: float = 0.98) -> Network:
    """Train on the findings of all ``docs``; equal findings count once.

    Up to ``share`` findings are fitted at once.  More are dealt into shares of about that size, and these
    to ROUNDS rounds.  A round's shares are all learned from the same weights, and the new weights are the
    mean of theirs.  Calibration and threshold follow from all findings that are held out, a quarter.
    """
    found = docs.select(F.explode(F.arrow_udf(findings, "array<struct<codes:binary,label:int>>")("text")).alias("f"))
    found = cut_lineage(found.select("f.*").distinct(), "findings")
    if found.count() <= share:
        return train(*_arrays(found.toArrow()))
    held = F.pmod(F.hash("codes"), F.lit(4)) == 3
    sizes = {(r.held, r.label): r["count"] for r in found.groupBy(held.alias("held"), "label").count().collect()}
    if len(sizes) < 4:
        return replace(_start(1), threshold=2.0)
    few, rarer = min((sizes[False, y], y) for y in (0, 1))
    shares = max(ROUNDS, -(-(sizes[False, 0] + sizes[False, 1]) // share))
    # Findings of a rare kind take part in every share, or some would have nothing to tell apart.
    everywhere = (F.col("label") == rarer) & F.lit(few <= share)
    dealt = F.when(everywhere, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("codes"), F.lit(shares)).cast("int")))
    dealt = cut_lineage(found.filter(~held).withColumn("share", F.explode(dealt)), "shares")
    network = _start(1)
    for i in range(ROUNDS):
        part = dealt.filter(F.col("share") % ROUNDS == i)
        rows = part.groupBy("share").applyInArrow(_study(network, i + 1), "at int, x long").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
        x = rows.sort_by("at").column("x").to_numpy() / 2.0**32 / len(range(i, shares, ROUNDS))
        filters, bias, weights = np.split(x, [network.filters.size, network.filters.size + FILTERS])
        network = Network(filters.reshape(network.filters.shape), bias, weights)

    def scores(codes: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(-1, INSIDE + 2 * AROUND)
        return pa.array(np.floor(network.logits(rows) * 100) / 100)

    scored = found.filter(held).select("label", F.arrow_udf(scores, "double")("codes").alias("z")).groupBy("label", "z").count()
    z, y, n = (scored.orderBy("label", "z").toArrow().column(c).to_numpy() for c in ("z", "label", "count"))
    return calibrated(network, z, y, n, recall)


def spans(texts: pa.Array, network: Network) -> pa.Array:
    """All spans of each text by start, then kind; the network's never overlap a pattern's."""
    found, open_ = [], []
    for i, text in enumerate(texts.to_pylist()):
        known = known_spans(text or "")
        found.append(known)
        open_ += [(i, s, e, w) for s, e in candidates(text or "") if not any(a < e and s < b for a, b, _ in known)
                  for w in windows(text, s, e)]
    if open_:
        hit = network.chance(np.stack([x[3] for x in open_])) >= network.threshold
        for i, s, e in dict.fromkeys(x[:3] for x, h in zip(open_, hit, strict=True) if h):
            found[i] = sorted([*found[i], (s, e, "network")], key=lambda x: (x[0], KINDS.index(x[2])))
    return pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in row] for row in found],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def with_secrets(docs: DataFrame, network: Network, column: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each whole ``text``: kind, start and end in code points, end exclusive.

    A null or empty text has none.  A column that is already named ``column`` is replaced.
    """
    def find(texts: pa.Array) -> pa.Array:
        return spans(texts, network)

    return docs.withColumn(column, F.arrow_udf(find, _SPANS)("text"))


def redact(docs: DataFrame, network: Network, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret; other texts, and nulls, stay as they are."""
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans(texts, network).to_pylist(), strict=True):
            parts, at = [], 0
            for s in found:
                if s["end"] > at:
                    parts += [text[at : s["start"]], mark] if s["start"] >= at else []
                    at = s["end"]
            out.append("".join([*parts, text[at:]]) if found else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", F.arrow_udf(clean, "string")("text"))
