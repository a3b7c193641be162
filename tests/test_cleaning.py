"""Cleaning jobs checked against plain-Python versions of the same rules, and their audits."""

import pandas as pd
import pytest
from armorica.plans import cleaning
from tests.helpers import _norm


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _py(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("codes,dropped", [
    (["00000", "nan", "00000"], True),
    (["00000", "29019"], False),
    (["00000", None], False),
    ([], False),
])
def test_placeholder_code_column_dropped_only_when_all_placeholders(spark, codes, dropped):
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "src_seq long, code_insee string")
    out = cleaning.drop_placeholder_column(rows, "code_insee")
    assert ("code_insee" not in out.columns) == dropped
    assert out.count() == len(codes)
