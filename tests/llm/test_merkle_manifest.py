"""The Merkle manifest against a plain tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from armorica.llm import merkle_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(level, below, proofs):
    """Root of a level; each leaf's proof gains what stands beside it on the way."""
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for node in run:
                beside = tuple("".join(level[j] for j in run if side(j, node)) for side in (int.__lt__, int.__gt__))
                for leaf in below[node]:
                    proofs[leaf].append(beside)
        below = [sum((below[j] for j in run), []) for run in runs]
        level = [digest("".join(level[j] for j in run)) for run in runs]
    return level[0], below[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 1, "z": 5, "é": 2}, {"a": 1025, "b": 2048, "c": 2500}])
def test_tree_matches_a_plain_one(spark, sizes):
    rows = [(None if i == 0 else i // 2, group, digest(f"{group}{i}"), "own") for group, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string").repartition(3)
    got = merkle_manifest.with_proofs(table, "lang", "doc_id").withColumn(
        "folded", merkle_manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    proofs, subroots, members, of = {r[2]: [] for r in rows}, [], [], {}
    for group in sizes:
        leaves = [r[2] for r in sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]
        subroot, below = climb(leaves, [[leaf] for leaf in leaves], proofs)
        subroots.append(subroot)
        members.append(below)
        of |= dict.fromkeys(below, subroot)
    root, _ = climb(subroots, members, proofs)
    assert {r.leaf: (r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got} == {leaf: (of[leaf], root, proofs[leaf]) for leaf in proofs}
    assert all(r.folded == root for r in got) and len(got) == len(rows)


def test_odd_rows(odd_docs, no_docs):
    leaves = lambda docs: docs.withColumn("leaf", merkle_manifest.row_digest(F.col("doc_id"), F.col("text")))
    proven = merkle_manifest.with_proofs(leaves(odd_docs), "source", "doc_id")
    assert proven.columns == [*odd_docs.columns, "leaf", "subroot", "root", "proof"]
    assert proven.filter(merkle_manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == odd_docs.count()
    assert merkle_manifest.with_proofs(leaves(no_docs), "source", "doc_id").count() == 0
    first = leaves(odd_docs).filter("doc_id = 3").first()
    assert first.leaf == digest("1:38:One word")
