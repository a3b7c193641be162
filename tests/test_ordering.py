"""Order-dependent operators: results must not depend on how the data is split."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from armorica.functions.text import is_blank
from armorica.operators import ordering


def test_assign_ids_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"))
    for parts in (1, 3, 17):
        out = ordering.assign_ids(df.repartition(parts), ["seq"], "nid", start=100, num_partitions=5)
        rows = sorted((r["seq"], r["nid"]) for r in out.collect())
        assert [n for _, n in rows] == list(range(101, 5101))


def test_assign_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "seq long")
    assert ordering.assign_ids(df, ["seq"], "nid", start=3).count() == 0


def test_dedup_first_keeps_smallest_order_with_null_keys(spark):
    rows = [(1, None, "a"), (2, None, "b"), (3, "k", "c"), (0, "k", "d"), (5, "z", None)]
    df = spark.createDataFrame(rows, "seq long, k string, v string")
    for parts in (1, 4):
        got = sorted(tuple(r) for r in ordering.dedup_first(df.repartition(parts), ["k"], "seq").collect())
        assert got == [(0, "k", "d"), (1, None, "a"), (5, "z", None)]


def test_fill_from_group_uses_earliest_named_row_even_later(spark):
    # One hot group (0, 0) holding most rows, as missing coordinates do.
    rows = [(i, None, 0.0) for i in range(200)] + [(500, "Later name", 0.0), (300, "Early name", 0.0),
                                                     (7, " ", 1.0), (8, None, 2.0), (9, "Own", 2.0)]
    df = spark.createDataFrame(rows, "seq long, name string, g double")
    out = ordering.fill_from_group(df, "name", ["g"], "seq", is_blank("name"), filled_flag="filled")
    got = {r["seq"]: (r["name"], r["filled"]) for r in out.collect()}
    assert got[0] == ("Early name", True) and got[199] == ("Early name", True)
    assert got[500] == ("Later name", False)
    assert got[7] == (" ", False)
    assert got[8] == ("Own", True)


def test_rank_within_groups_matches_window(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("k"),
                                     F.col("id").alias("seq"))
    got = ordering.rank_within_groups(df, ["k"], "seq", "r", bucket_width=100)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("seq")))
    assert sorted((tuple(r) for r in got.select("k", "seq", "r").collect()), key=repr) == \
        sorted((tuple(r) for r in want.select("k", "seq", "r").collect()), key=repr)


def test_split_tail_marks_last_items_per_page(spark):
    df = spark.createDataFrame([(1, i) for i in range(6)] + [(2, 0), (2, 1)], "page long, pos int")
    out = ordering.split_tail(df, 4, "pos", "page", "tail")
    got = sorted((r["page"], r["pos"], r["tail"]) for r in out.collect())
    assert [t for p, _, t in got if p == 1] == [False, False, True, True, True, True]
    assert [t for p, _, t in got if p == 2] == [True, True]
    none = ordering.split_tail(df, 0, "pos", "page", "tail")
    assert none.filter("tail").count() == 0


def test_first_rows_keep_their_keys_as_they_are(spark):
    rows = spark.createDataFrame([("a", -0.0, 1), ("a", 0.0, 2), (None, None, 3)], "k string, x double, n int")
    assert sorted(map(str, ordering.dedup_first(rows, ["k", "x"], "n").collect())) == [
        "Row(k='a', x=-0.0, n=1)", "Row(k=None, x=None, n=3)"]
