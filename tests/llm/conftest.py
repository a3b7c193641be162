import pytest

# All texts, secrets and insults in these tests are made up.
WORDS = "river stone field house garden window letter market bridge winter summer morning paper silver".split()


def prose(n, seed=0):
    return " ".join(WORDS[(i * i + seed * (i + 3)) % len(WORDS)] + str((i * 7 + seed) % 11) for i in range(n))


ODD_ROWS = [
    (1, None, None, None), (2, "", "a", "x"), (3, "One word", None, "x"), (None, "A text without an id.", "a", "x"),
    (4, prose(60), "a", "x"), (5, prose(60), "a", "x"), (5, prose(60), "a", "x"), (6, " \t\n ", "b", None),
    (7, prose(9000, 3), "b", "x"), (8, "é東🙂 you idiot!", "b", "x"), (9, "z" * 40_000, "b", "x"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, an empty and very long texts, repeated rows, and columns named like the operators' own."""
    schema = "doc_id long, text string, source string, score string"
    docs = spark.createDataFrame(ODD_ROWS, schema)
    for name in ("token_ids", "decoded", "secrets", "copy", "fingerprint", "toxicity", "key", "band", "component", "n"):
        docs = docs.selectExpr("*", f"'own' as {name}")
    return docs


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
