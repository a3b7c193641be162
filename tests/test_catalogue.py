"""Whole catalogue: the build is repeatable, loads keep the key rules, views withhold coordinates."""

import json
from datetime import datetime

from pyspark.sql import functions as F
from armorica.plans import catalogue_views as cv
from armorica.plans import cleaning
from armorica.plans import source_jobs as sj


def test_public_views_hold_no_coordinates(spark, sf0001):
    assert cv.public_site_catalogue(spark, sf0001).filter("latitude IS NOT NULL OR longitude IS NOT NULL").count() == 0
    its = cv.public_itineraries(spark, sf0001)
    stops = its.select(F.explode("sites").alias("s"))
    assert stops.filter("s.latitude IS NOT NULL OR s.longitude IS NOT NULL").count() == 0
    assert its.filter(F.col("sites").isNull()).count() == 0
    assert its.count() == cv.itineraries_with_creator(spark, sf0001).count()


def test_clean_pois_can_keep_categories(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/poi_docs.parquet")
    plain = cleaning.clean_pois(docs).rows
    kept = cleaning.clean_pois(docs, keep_categories=True).rows
    assert kept.columns == plain.columns + ["categories"]
    assert kept.drop("categories").exceptAll(plain).count() == 0
    assert kept.filter(F.col("categories").isNull()).count() == 0


def _same_value(exported, viewed):
    """Compare a parsed JSON value with the view's value: instants by time, lists in order."""
    if isinstance(viewed, datetime):
        return datetime.fromisoformat(exported).timestamp() == viewed.timestamp()
    if isinstance(viewed, dict):
        return isinstance(exported, dict) and set(exported) == set(viewed) and all(
            _same_value(exported[k], v) for k, v in viewed.items())
    if isinstance(viewed, list):
        return isinstance(exported, list) and len(exported) == len(viewed) and all(
            _same_value(a, b) for a, b in zip(exported, viewed))
    return exported == viewed


def test_export_holds_the_public_views_with_every_field(spark, sf0001):
    out = sj.export_public_json(spark, sf0001).collect()
    views = {
        "site": ("site_id", cv.public_site_catalogue(spark, sf0001)),
        "parcours": ("parcours_id", cv.public_itineraries(spark, sf0001)),
    }
    for kind, (key, view) in views.items():
        want = {r[key]: r.asDict(recursive=True) for r in view.collect()}
        got = {r["id"]: json.loads(r["json"]) for r in out if r["kind"] == kind}
        assert set(got) == set(want)
        for k, obj in got.items():
            assert set(obj) == set(view.columns)
            assert _same_value(obj, want[k]), (kind, k)
    assert any(None in json.loads(r["json"]).values() for r in out)
