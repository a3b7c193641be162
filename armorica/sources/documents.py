"""Document collections stored as JSON lines: full scans with a fixed schema, appends, seeding.

The document store of the catalogue is re-aimed at JSON-lines folders; any Spark data source
that yields the same fields can be passed as ``fmt``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armorica import presets
from armorica.functions import text as TX

POI_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("nom_site", T.StringType()),
    T.StructField("type_site", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("code_postal_et_nom_commune", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("src_seq", T.LongType()),
])

POI_FEED_SCHEMA = T.StructType([
    T.StructField("Nom_du_POI", T.StringType()),
    T.StructField("Categories_de_POI", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Latitude", T.StringType()),
    T.StructField("Longitude", T.StringType()),
    T.StructField("Code_postal_et_commune", T.StringType()),
    T.StructField("Date_de_mise_a_jour", T.StringType()),
    T.StructField("src_seq", T.LongType()),
])


def read_documents(spark: SparkSession, path: str, schema: T.StructType = POI_DOCUMENT_SCHEMA,
                   fmt: str = "json") -> DataFrame:
    """Full scan of a collection with a fixed schema: absent fields are null, extra ones ignored.

    NaN coordinates are read as null.
    """
    df = spark.read.schema(schema).format(fmt).load(path)
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: TX.nan_to_null(c) for c in doubles})


def write_documents(df: DataFrame, path: str) -> None:
    """Append one JSON document per row, null fields written as null."""
    df.write.mode("append").option("ignoreNullFields", False).json(path)


def poi_documents_from_feed(feed: DataFrame, tz: str = presets.FEED_TZ,
                            as_of: datetime = presets.AS_OF) -> DataFrame:
    """Map raw POI CSV rows to documents: typed coordinates and UTC update times as text.

    Coordinates that are empty or not numbers become null.  The update date is read strictly as
    ``yyyy-MM-dd`` local midnight in ``tz``; anything else takes ``as_of``.
    """
    local = TX.local_date_to_utc("Date_de_mise_a_jour", tz)
    updated = F.coalesce(local, F.lit(as_of))
    return feed.select(
        "src_seq",
        F.col("Nom_du_POI").alias("nom_site"),
        F.col("Categories_de_POI").alias("type_site"),
        F.col("Description").alias("description"),
        TX.parse_decimal("Latitude").alias("latitude"),
        TX.parse_decimal("Longitude").alias("longitude"),
        F.col("Code_postal_et_commune").alias("code_postal_et_nom_commune"),
        TX.utc_iso_text(updated).alias("updated_at"),
    )
