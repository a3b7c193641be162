"""Sources and sinks: exact round trips, rejects, saved fetches, versions and fallbacks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armorica.sources import delimited, snapshots
from armorica.sources.versions import CatalogStore

FETCH = "fetch_id long, source string, url string, fetched_at timestamp, http_status int, content_type string, body string"


def fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_csv_round_trip_is_exact(spark):
    rows = [("a", None, 1.5), ("", " x\t", 2.0), (' "q";z\nnl ', " é😀", None), ("NA", "null", 0.1 + 0.2),
            ("00123", "", -0.0)]
    df = spark.createDataFrame(rows, "s string, t string, v double")
    path = os.path.join(fresh(), "stage")
    delimited.write_csv(df, path)
    back = delimited.read_staged(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(Exception):
        delimited.read_staged(spark, os.path.join(fresh(), "missing"), df.schema).count()


def test_delimited_sets_aside_long_lines(spark):
    d = fresh()
    with open(os.path.join(d, "feed.csv"), "w", encoding="utf-8") as f:
        f.write('a;b;c\n1;2;3\n4;5\n6;7;8;9\n"x\ny";"2;2";3\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    rows, rejects = delimited.read_delimited(spark, os.path.join(d, "feed.csv"), schema, os.path.join(d, "parsed"))
    assert sorted(tuple(r) for r in rows.fillna("-").collect()) == [("1", "2", "3"), ("4", "5", "-"),
                                                                     ("x\ny", "2;2", "3")]
    assert [r["line_text"] for r in rejects.collect()] == ["6;7;8;9"]



def test_delimited_counts_fields_of_very_long_lines(spark):
    d = fresh()
    long_text = ('word; "quoted" ' * 14000)[:200000]
    quoted = '"' + long_text.replace('"', '""') + '"'
    with open(os.path.join(d, "feed.csv"), "w", encoding="utf-8") as f:
        f.write(f'a;b;c\n1;{quoted};3\n4;{quoted};6;7\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    rows, rejects = delimited.read_delimited(spark, os.path.join(d, "feed.csv"), schema, os.path.join(d, "parsed"))
    got = rows.collect()
    assert [(r["a"], r["c"]) for r in got] == [("1", "3")]
    assert got[0]["b"] == long_text
    assert [len(r["line_text"]) for r in rejects.collect()] == [len(f"4;{quoted};6;7")]


def test_feed_written_with_empty_nulls_reads_back_nulls(spark):
    d = fresh()
    df = spark.createDataFrame([(1, None, "x"), (2, "", None)], "k long, a string, b string")
    delimited.write_csv(df, os.path.join(d, "feed"), sep=";", null_text="")
    rows, _ = delimited.read_delimited(spark, os.path.join(d, "feed"), df.schema, os.path.join(d, "parsed"))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, None, "x"), (2, None, None)]


def test_versions_publish_only_complete_sets(spark):
    store = CatalogStore(spark, fresh())
    assert store.current_version() == 0
    assert store.write_and_publish({"a": spark.range(3), "b": spark.range(2)}) == 1
    change = store.change()
    change.replace("a", spark.range(10))
    with pytest.raises(Exception):
        change.replace("b", spark.range(1).select(F.raise_error(F.lit("boom"))))
    assert store.current_version() == 1 and store.read("a").count() == 3
    assert sorted(map(tuple, store.history().collect())) == [(1, "a", 3, True), (1, "b", 2, True)]


def test_appends_leave_stored_files_alone(spark):
    root = fresh()
    store = CatalogStore(spark, root)
    store.write_and_publish({"a": spark.range(3).selectExpr("id", "'x' as t"), "b": spark.range(2)})

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/tables") for f in names}

    before = files()
    change = store.change()
    added = change.append("a", spark.range(7, 9).selectExpr("'y' as t", "id"))
    change.report("log", spark.range(1))
    assert change.publish() == 2
    assert {k: v for k, v in files().items() if k in before} == before
    assert not any("/b/" in name for name in set(files()) - set(before))
    assert [tuple(r) for r in added.orderBy("id").collect()] == [(7, "y"), (8, "y")]
    assert store.read("a").count() == 5 and store.read("a", 1).count() == 3 and store.read("log").count() == 1
    assert sorted(map(tuple, store.history().collect())) == [
        (1, "a", 3, False), (1, "b", 2, False), (2, "a", 5, True), (2, "b", 2, True)]
    assert store.change().tables.keys() == {"a", "b"}


def test_a_purge_leaves_files_of_live_rows_alone(spark):
    store = CatalogStore(spark, fresh())
    rows = spark.range(100).selectExpr("id", "id % 3 as g", "if(id % 10 = 0, timestamp'2020-01-01', null) as deleted_at")
    store.write_and_publish({"a": rows.repartition(4), "b": rows.limit(0)})
    live = {f for f in store.read("a").inputFiles() if "is_deleted=false" in f}
    change = store.change()
    change.alter("a", "id", spark.createDataFrame([(0,), (10,), (555,)], "k long"))
    change.alter("b", "id", spark.createDataFrame([(0,)], "k long"))
    change.publish()
    assert live and live < set(store.read("a").inputFiles())
    assert store.read("a").exceptAll(rows.filter("id not in (0, 10)")).count() == 0
    change = store.change()
    change.alter("a", "g", spark.createDataFrame([(1,), (None,)], "g long"), {"deleted_at": F.lit("2021-01-01").cast("timestamp")})
    change.publish()
    assert store.read("a").filter("deleted_at = '2021-01-01'").count() == 32
    change = store.change()
    change.alter("a", "id", spark.range(200))
    change.publish()
    assert [r.row_count for r in store.history().filter("table_name = 'a'").orderBy("version").collect()] == [100, 98, 98, 0]
    assert store.read("a").columns == rows.columns and store.read("a").count() == 0 and store.read("b").count() == 0


def test_ids_of_deleted_rows_are_not_given_again(spark):
    store = CatalogStore(spark, fresh())
    store.write_and_publish({"a": spark.range(10)})
    change = store.change()
    change.replace("a", change.read("a").filter("id < 5"))
    change.publish()
    assert store.change().last_id("a") == 9
    empty = store.change()
    empty.replace("a", spark.range(0))
    empty.publish()
    assert store.change().last_id("a") == 9 and store.read("a").count() == 0


def test_a_change_of_an_outdated_version_is_refused(spark):
    store = CatalogStore(spark, fresh())
    early, late = store.change(), store.change()
    early.replace("a", spark.range(1))
    early.publish()
    late.replace("a", spark.range(2))
    with pytest.raises(RuntimeError):
        late.publish()
    assert store.read("a").count() == 1


def test_stored_keys_are_joined_without_a_shuffle(spark):
    store = CatalogStore(spark, fresh())
    store.write_and_publish({"a": spark.range(1000)})
    change = store.change()
    change.keys("a", F.col("id").cast("string"))
    change.append("a", spark.range(1000, 1500))
    change.publish()
    change = store.change()
    keys = change.keys("a", F.col("id").cast("string"))
    rows = spark.range(900, 1600).select(F.col("id").cast("string").alias("key"))
    for stored in keys:
        rows = rows.join(stored.hint("merge"), "key", "left_anti")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert len(keys) == 2 and plan.count("Exchange") == 1
    assert rows.count() == 100


def test_fallback_tiers(spark):
    root = fresh()
    schema = T.StructType([T.StructField("id", T.LongType())])
    live = snapshots.read_with_fallback(spark, "s", lambda: spark.range(4), root, schema)
    assert (live.tier, live.rows.count()) == ("live", 4)
    missing = os.path.join(fresh(), "nothing")
    snap = snapshots.read_with_fallback(spark, "s", lambda: spark.read.parquet(missing), root, schema)
    assert (snap.tier, snap.rows.count()) == ("snapshot", 4)
    empty = snapshots.read_with_fallback(spark, "other", lambda: spark.read.parquet(missing), root, schema)
    assert (empty.tier, empty.rows.count()) == ("empty", 0)


def test_jobs_with_a_lasting_root(spark, sf0001, tmp_path):
    from armorica.plans import source_jobs as jobs

    root = str(tmp_path / "root")
    tiers = lambda d: {(r["tier"], r["row_count"] > 0) for r in jobs.read_with_fallback(spark, d, root).collect()}
    assert tiers(str(tmp_path / "missing")) == {("empty", False)}
    assert tiers(sf0001) == {("live", True)}
    assert tiers(str(tmp_path / "missing")) == {("snapshot", True)}
    once = jobs.seed_poi_documents(spark, sf0001, root=root).count()
    assert jobs.seed_poi_documents(spark, sf0001, root=root).count() == 2 * once
    once = jobs.export_public_json(spark, sf0001, root=root).count()
    assert jobs.export_public_json(spark, sf0001, root=root).count() == once
    once = jobs.stage_csv_roundtrip(spark, sf0001, root=root).count()
    assert jobs.stage_csv_roundtrip(spark, sf0001, root=root).count() == once
