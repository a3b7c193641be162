"""Toxicity of documents by a weighted finite-state grammar over clauses.

Five transducers read the marked words of a clause: insults, threats, targets (the person spoken
to), negations and verbs of reported speech.  Each keeps its own state and weighs the insults and
threats that it sees: an insult that follows "you" counts more, one that is negated or quoted
counts less.  Their composition is one automaton, which scores whole clauses.  A text's clause
scores then give the chance that it is toxic.

The insults are word beginnings with weights, learned from labelled documents on top of a short
general list; so inflected and compound forms match, in any language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armorica.llm.words import PUNCTUATION, Lexicon, hash_of, segments

INSULTS = "idiot moron imbecile scum loser trash stupid pathetic disgusting worthless clown idiota imbécil " \
          "estúpido basura crétin connard ordure minable abruti trottel dummkopf abschaum versager".split()
THREATS = "kill kills killing murder murdering strangle strangling stab stabbing töten töte umbringen tuer tuerai matar " \
          "mataré matarte".split()
TARGETS = "you your u du dich dein deine ihr euch tu toi ton vous votre tú usted ustedes vosotros".split()
# A word ends at a straight apostrophe, so "isn't" reads as "isn" and "t"; a curved one is a letter.
CONTRACTED = "isn aren wasn weren ain don doesn didn won wouldn".split()
NEGATIONS = [*"not never cannot nicht kein keine niemals pas jamais nunca jamás".split(), *CONTRACTED, *(f"{w}’t" for w in CONTRACTED)]
REPORTS = "said says told wrote quoted called sagte schrieb nannte déclare écrit appelé dijo escribió llamó".split()

SYMBOLS = ("insult", "threat", "target", "negation", "report", "gap")
SCOPE = 3  # words that a negation reaches; more words between two marked ones read as "gap"
STEM_BYTES = (4, 5, 6, 8)

# state -> symbol -> (next state, factor on the weight of an insult or threat); else it stays, with 1.
TARGETING = {0: {"target": (1, 1.0)}, 1: {"insult": (1, 1.5), "threat": (1, 2.0)}}
NEGATING = {0: {"negation": (1, 1.0)}, 1: {"insult": (0, 0.4), "threat": (0, 0.3), "gap": (0, 1.0)}}
REPORTING = {0: {"report": (1, 1.0)}, 1: {"insult": (1, 0.6), "threat": (1, 0.5)}}
REPEATING = {0: {"insult": (1, 1.0), "threat": (1, 1.0)}, 1: {"insult": (1, 1.2), "threat": (1, 1.5)}}


def compose(*transducers: dict) -> list[list[tuple[int, float]]]:
    """One automaton that runs all transducers side by side and multiplies their factors."""
    start = (0,) * len(transducers)
    number, table, at = {start: 0}, [], 0
    while at < len(number):
        row = []
        for symbol in SYMBOLS:
            moves = [t[s].get(symbol, (s, 1.0)) for t, s in zip(transducers, list(number)[at], strict=True)]
            state = number.setdefault(tuple(m[0] for m in moves), len(number))
            row.append((state, float(np.prod([m[1] for m in moves]))))
        table.append(row)
        at += 1
    return table


GRAMMAR = compose(TARGETING, NEGATING, REPORTING, REPEATING)

_CLAUSE_END = np.isin(np.arange(256), list(b".!?;:\n"))


@dataclass
class Model:
    """Weights of word beginnings by their length in bytes, and of a text's features."""

    stems: dict[int, Lexicon] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.5, 0.5, 0.0]))


def _lexicon(words: dict[str, float]) -> Lexicon:
    return Lexicon(np.array([hash_of(w) for w in words], dtype=np.uint64), np.array(list(words.values())))


_MARKS = _lexicon({w: float(k) for k, ws in ((1, THREATS), (2, TARGETS), (3, NEGATIONS), (4, REPORTS)) for w in ws})
_GENERAL = _lexicon(dict.fromkeys(INSULTS, 3.0))


def features(texts: pa.Array, model: Model) -> np.ndarray:
    """For each text: 1, log of its clauses' sum, largest clause, log of matched clauses, sum per 100 words."""
    total, top, clauses, words = np.zeros((4, len(texts)))
    for s in segments(texts, between=PUNCTUATION):
        np.add.at(words, s.text, 1)
        whole = s.hashes()
        weight = np.zeros(len(whole))
        for at, value in [_GENERAL.find(whole), *_stem_matches(s, model)]:
            np.maximum.at(weight, at, value)
        symbol = np.where(weight > 0, 0, -1)
        at, kind = _MARKS.find(whole)
        symbol[at] = np.where(weight[at] > 0, 0, kind)
        weight[symbol == 1] = 4.0
        clause = np.cumsum(_CLAUSE_END[s.data])[s.starts] + s.text * (len(s.data) + 1)
        marked = np.flatnonzero(symbol >= 0)
        marked = marked[np.isin(clause[marked], clause[weight > 0])]
        last, state, score, seen = None, 0, 0.0, -1
        for i, c, k, w in zip(marked.tolist(), clause[marked].tolist(), symbol[marked].tolist(),
                              weight[marked].tolist(), strict=True):
            if c != last:
                last, state, score = c, 0, 0.0
            elif i - seen > SCOPE:
                state = GRAMMAR[state][5][0]
            state, factor = GRAMMAR[state][k]
            seen = i
            if w:
                t = s.text[i]
                clauses[t] += score == 0
                score += w * factor
                total[t] += w * factor
                top[t] = max(top[t], score)
    return np.stack([np.ones(len(texts)), np.log1p(total), np.minimum(top, 50) / 10, np.log1p(clauses),
                     100 * total / np.maximum(words, 20) / 10], axis=1)


def _stem_matches(s, model: Model):
    for length, lexicon in model.stems.items():
        at, value = lexicon.find(s.hashes(length))
        long_enough = (s.ends - s.starts)[at] >= length
        yield at[long_enough], value[long_enough]


def score(texts: pa.Array, model: Model) -> pa.Array:
    return pa.array(1 / (1 + np.exp(-(features(texts, model) @ model.weights))))


def fit(texts: pa.Array, toxic: np.ndarray, least_evidence: float = 25.0) -> Model:
    """Learn stems and weights from labelled texts.

    A stem is kept if its documents are toxic more often than others, with a log-likelihood ratio
    of ``least_evidence`` or more: among a million stems that chance had made, about one would pass.
    """
    model, toxic = Model(), np.asarray(toxic, dtype=bool)
    base = toxic.mean() if len(toxic) else 0.0
    if not 0 < base < 1:
        return model
    for length in STEM_BYTES:
        seen = []
        for s in segments(texts, 1 << 20, PUNCTUATION):
            long_enough = s.ends - s.starts >= length
            pair = np.stack([s.hashes(length)[long_enough], s.text[long_enough].astype(np.uint64)])
            order = np.lexsort(pair)
            pair = pair[:, order]
            if len(order):  # each stem once a text, then its texts and the toxic ones among them
                pair = pair[:, np.append(True, (pair[:, 1:] != pair[:, :-1]).any(axis=0))]
                stem, at = np.unique(pair[0], return_inverse=True)
                seen.append((stem, np.bincount(at), np.bincount(at, weights=toxic[pair[1].astype(np.int64)])))
        stem, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in seen)]), return_inverse=True)
        n, bad = (np.bincount(at, weights=np.concatenate([np.zeros(0), *(x[i] for x in seen)]), minlength=len(stem)) for i in (1, 2))
        evidence = 2 * (bad * np.log(np.maximum(bad, 1e-9) / (n * base))
                        + (n - bad) * np.log(np.maximum(n - bad, 1e-9) / (n * (1 - base))))
        weight = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((n - bad + 0.5) / ((~toxic).sum() + 1))
        keep = (evidence >= least_evidence) & (weight > 0.7)
        model.stems[length] = Lexicon(stem[keep], weight[keep])
    x = features(texts, model)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-(x @ w)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.5 * w).clip(-3, 3)
    model.weights = w
    return model


def learn(docs: DataFrame, labels: DataFrame, toxic_docs: int = 2000, clean_docs: int = 4000,
          longest: int = 20_000) -> Model:
    """Fit the grammar on a bounded sample of ``labels(doc_id, toxic)`` and their texts.

    The sample holds about ``toxic_docs`` and ``clean_docs`` labelled documents of at most
    ``longest`` characters, chosen by a hash of the id.
    """
    labels = labels.select(F.col("doc_id").alias("id"), "toxic").filter("toxic in (0, 1)").dropDuplicates(["id"])
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, toxic_docs / max(counts.get(1, 0), 1)).otherwise(
        clean_docs / max(counts.get(0, 0), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = chosen.limit(2 * (toxic_docs + clean_docs))  # a firm bound; the hash takes half of it
    sample = (docs.filter(F.length("text") <= longest).join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
              .select("text", "toxic").limit(2 * (toxic_docs + clean_docs)).toArrow())
    return fit(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy())


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each ``text`` is toxic.

    Texts without words, and nulls, get the score of a text without insults.  A column that is
    already named ``column`` is replaced; repeated rows get equal scores.
    """
    def toxicity(texts: pa.Array) -> pa.Array:
        return score(texts, model)

    return docs.withColumn(column, F.arrow_udf(toxicity, "double")("text"))
