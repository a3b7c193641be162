"""Jobs at the edges of the pipeline: document scans and seeding, stage snapshots, fallbacks, exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armorica import presets
from armorica.plans import catalogue_views
from armorica.session import run_dir, table_path
from armorica.sources import delimited, documents, export, snapshots

SOURCE_SCHEMAS = {
    "poi_docs": documents.POI_DOCUMENT_SCHEMA,
    "activity_feed": delimited.ACTIVITY_FEED_SCHEMA,
    "commune_list": "line_no long, code_officiel_departement string, nom_officiel_departement string, "
                    "code_officiel_commune string, nom_officiel_commune string",
    "fetch_archive": "fetch_id long, source string, url string, fetched_at timestamp, http_status int, "
                     "content_type string, body string",
}


def read_poi_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the POI collection with the fixed document schema."""
    return documents.read_documents(spark, table_path(data_dir, "poi_docs"), fmt="parquet")


def seed_poi_documents(spark: SparkSession, data_dir: str, tz: str = presets.FEED_TZ,
                       as_of: datetime = presets.AS_OF, root: str | None = None) -> DataFrame:
    """Map the raw POI feed to documents, append them to the collection under ``root`` and return it."""
    feed = spark.read.schema(documents.POI_FEED_SCHEMA).parquet(table_path(data_dir, "poi_feed"))
    docs = documents.poi_documents_from_feed(feed, tz, as_of)
    path = f"{root or run_dir(spark, 'poi_collection')}/documents"
    documents.write_documents(docs, path)
    schema = T.StructType([f for f in docs.schema.fields])
    return spark.read.schema(schema).json(path)


def stage_csv_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the POI documents as a CSV stage, replacing that under ``root``, and read them back with their schema."""
    docs = read_poi_documents(spark, data_dir)
    path = f"{root or run_dir(spark, 'stages')}/poi_docs"
    delimited.write_csv(docs, path)
    return delimited.read_staged(spark, path, documents.POI_DOCUMENT_SCHEMA)


def read_with_fallback(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read each source live (saving a snapshot), else its last snapshot, else empty; report the tier.

    Snapshots are kept under ``root``; only runs with the same root can fall back on earlier ones.
    """
    root = root or run_dir(spark, "snapshots")
    parts = []
    for name in SOURCE_SCHEMAS:
        path, schema = table_path(data_dir, name), SOURCE_SCHEMAS[name]

        def live(p=path):
            return spark.read.parquet(p)

        got = snapshots.read_with_fallback(spark, name, live, root, schema)
        parts.append(got.rows.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("source"), F.lit(got.tier).alias("tier"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_public_json(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the public site and itinerary views as JSON lines and return the published objects.

    They replace an earlier export under the same ``root``.
    """
    root = root or run_dir(spark, "public_export")
    sites = catalogue_views.public_site_catalogue(spark, data_dir)
    its = catalogue_views.public_itineraries(spark, data_dir)
    export.export_json(sites, f"{root}/sites")
    export.export_json(its, f"{root}/parcours")
    s = spark.read.text(f"{root}/sites").select(
        F.lit("site").alias("kind"), F.get_json_object("value", "$.site_id").cast("long").alias("id"),
        F.col("value").alias("json"))
    p = spark.read.text(f"{root}/parcours").select(
        F.lit("parcours").alias("kind"), F.get_json_object("value", "$.parcours_id").cast("long").alias("id"),
        F.col("value").alias("json"))
    return s.unionByName(p)
