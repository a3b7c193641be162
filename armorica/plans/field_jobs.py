"""Jobs that apply one cleaning or privacy rule to a whole source or catalogue table.

They expose each rule on its own so it can be checked and reused: splitting packed fields,
labelling categories, normalising names, parsing points, times and flags, finding person
names, and the keyed rules (first row per key, group fills, dense ids, commune resolution).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armorica import presets
from armorica.functions import privacy as P
from armorica.functions import text as T
from armorica.operators import ordering
from armorica.session import read_table

POI_KEY = ("nom_site", "type_site", "latitude", "longitude")


def read_poi_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI documents with NaN coordinates read as null."""
    df = read_table(spark, data_dir, "poi_docs")
    return df.withColumns({"latitude": T.nan_to_null("latitude"), "longitude": T.nan_to_null("longitude")})


def split_code_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 'code#commune' at the first '#' into code and commune, untrimmed."""
    df = read_table(spark, data_dir, "poi_docs")
    code, commune = T.split_pair("code_postal_et_nom_commune", "#")
    return df.select("src_seq", code.alias("code"), commune.alias("commune"))


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable category labels of each POI, as given and with repeats removed."""
    df = read_table(spark, data_dir, "poi_docs")
    labels = T.uri_fragments("type_site")
    return df.select("src_seq", labels.alias("labels")).withColumn("labels_dedup", T.dedup_tokens("labels"))


def normalize_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site names lower-cased with only letters (French accents kept) and single spaces."""
    df = read_table(spark, data_dir, "poi_docs")
    return df.select("src_seq", T.normalize_text("nom_site").alias("nom_clean"))


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'lat,lon' text of activity rows as two numbers, both or neither."""
    df = read_table(spark, data_dir, "activity_feed")
    lat, lon = T.parse_point("point_geo")
    return df.select("src_seq", lat.alias("point_lat"), lon.alias("point_lon"))


def parse_update_times(spark: SparkSession, data_dir: str, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Mixed update-time texts of POIs and activities as instants, the run day as fallback."""
    poi = read_table(spark, data_dir, "poi_docs").select(
        F.lit("poi_docs").alias("source"), F.col("src_seq").alias("seq"), F.col("updated_at").alias("raw"))
    act = read_table(spark, data_dir, "activity_feed").select(
        F.lit("activity_feed").alias("source"), F.col("src_seq").alias("seq"), F.col("Updated").alias("raw"))
    both = poi.unionByName(act)
    parsed = T.parse_instant("raw")
    return both.select(
        "source", "seq", "raw",
        F.coalesce(parsed, F.lit(T.day_start(as_of))).alias("parsed"),
        parsed.isNull().alias("fallback"),
    )


COMMUNE_LIST_COLUMNS = {
    "code_officiel_departement": "code_department",
    "nom_officiel_departement": "nom_department",
    "code_officiel_commune": "code_commune",
    "nom_officiel_commune": "nom_commune",
}


def trimmed_commune_list(commune_list: DataFrame) -> DataFrame:
    """The raw commune list with working column names and every field trimmed."""
    return commune_list.select(
        "line_no", *[T.trim_ws(src).alias(dst) for src, dst in COMMUNE_LIST_COLUMNS.items()]
    )


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune list fields with all Unicode whitespace trimmed from both ends."""
    return trimmed_commune_list(read_table(spark, data_dir, "commune_list"))


def person_name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows whose original name or description looks like a person's name."""
    df = read_table(spark, data_dir, "activity_feed")
    name = P.looks_like_person("SyndicObjectName")
    desc = P.looks_like_person("DetailIDENTDESCRIPTIONCOMMERCIALE")
    return df.select("src_seq", name.alias("name_match"), desc.alias("desc_match"), (name | desc).alias("flagged"))


def redact_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site descriptions: placeholder when missing, notice when they mention a person."""
    df = read_table(spark, data_dir, "tourist_sites")
    return df.select("site_id", P.redact_text("description").alias("description_out"))


def mask_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site names that look like a person replaced by a numbered label."""
    df = read_table(spark, data_dir, "tourist_sites")
    hit = P.looks_like_person("nom_site")
    label = F.when(F.coalesce(F.col("est_activite"), F.lit(False)), F.lit(presets.ACTIVITY_MASK_LABEL)) \
        .otherwise(F.lit(presets.POI_MASK_LABEL))
    out = F.when(hit, F.concat(label, F.lit(" #"), F.col("site_id").cast("string"))).otherwise(F.col("nom_site"))
    return df.select("site_id", out.alias("nom_out"), hit.alias("masked"))


def identifiable_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each username may identify a person (anything but a plain short handle)."""
    df = read_table(spark, data_dir, "app_users")
    return df.select("user_id", P.is_identifiable("username").alias("identifiable"))


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or zero activity coordinates filled from the packed point text, both or neither."""
    df = read_table(spark, data_dir, "activity_feed")
    lat, lon, done = backfill_pair(T.nan_to_null("GmapLatitude"), T.nan_to_null("GmapLongitude"), "point_geo")
    return df.select("src_seq", lat.alias("latitude"), lon.alias("longitude"), done.alias("backfilled"))


def backfill_pair(lat, lon, point):
    """(latitude, longitude, replaced): both replaced from ``point`` when either is null or 0."""
    plat, plon = T.parse_point(point)
    lat, lon = T._col(lat), T._col(lon)
    needs = lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0)
    do = F.coalesce(needs & plat.isNotNull(), F.lit(False))
    return F.when(do, plat).otherwise(lat), F.when(do, plon).otherwise(lon), do


def poi_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """First POI document per (name, categories, coordinates) in source order."""
    df = read_poi_docs(spark, data_dir)
    return ordering.dedup_first(df, POI_KEY, "src_seq")


def fill_names_from_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nameless POIs take the first name among documents with the same categories and coordinates."""
    df = read_poi_docs(spark, data_dir).select("src_seq", "nom_site", "type_site", "latitude", "longitude")
    out = ordering.fill_from_group(df, "nom_site", ["type_site", "latitude", "longitude"], "src_seq",
                                   T.is_blank("nom_site"), filled_flag="filled")
    return out.select("src_seq", "nom_site", "filled")


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of an id column, 0 for an empty table (one scalar to the driver)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def assign_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense site ids above the catalogue's maximum for every POI document, in source order."""
    start = max_id(read_table(spark, data_dir, "tourist_sites"), "site_id")
    docs = read_table(spark, data_dir, "poi_docs").select("src_seq")
    return ordering.assign_ids(docs, ["src_seq"], "site_id", start=start).select("src_seq", "site_id")


def commune_ids_by_name(communes: DataFrame) -> DataFrame:
    """One id per commune name: homonyms resolve to the highest id."""
    return communes.groupBy("nom_commune").agg(F.max("commune_id").alias("commune_id"))


def with_commune_id(rows: DataFrame, name: str, communes: DataFrame) -> DataFrame:
    """``rows`` with the ``commune_id`` of the commune named ``name``; null if the name is blank or unknown."""
    ids = commune_ids_by_name(communes).withColumnRenamed("nom_commune", "__key")
    return rows.withColumn("__key", F.when(~T.is_blank(name), F.col(name))).join(ids, "__key", "left").drop("__key")


def resolve_commune_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune ids for the commune names of activity rows; unmatched rows have a null id."""
    df = read_table(spark, data_dir, "activity_feed").select(
        "src_seq", T.trim_ws("DetailIDENTADRESSECOMMUNE").alias("nom_commune"))
    return with_commune_id(df, "nom_commune", read_table(spark, data_dir, "communes"))


def reclassify_catalogue_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-or-place recomputed from site names, and whether it agrees with the stored flags."""
    df = read_table(spark, data_dir, "tourist_sites")
    clean = T.normalize_text("nom_site")
    act = T.contains_keyword(clean)
    agrees = (act == F.coalesce(F.col("est_activite"), F.lit(False))) & \
             ((~act) == F.coalesce(F.col("est_lieu"), F.lit(False)))
    return df.select("site_id", clean.alias("nom_clean"), act.alias("est_activite_calc"),
                     (~act).alias("est_lieu_calc"), agrees.alias("agrees"))


def sanitize_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiable incoming usernames replaced by user_<id>, with collisions marked."""
    from armorica.operators.accounts import sanitize_usernames as sanitize

    return sanitize(read_table(spark, data_dir, "app_users"))


def unresolved_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune names used by the feeds that match no catalogue commune, with their row counts."""
    _, poi_commune = T.split_pair("code_postal_et_nom_commune", "#")
    poi = read_table(spark, data_dir, "poi_docs").select(
        F.lit("poi_docs").alias("source"), T.trim_ws(poi_commune).alias("nom_commune"))
    act = read_table(spark, data_dir, "activity_feed").select(
        F.lit("activity_feed").alias("source"), T.trim_ws("DetailIDENTADRESSECOMMUNE").alias("nom_commune"))
    names = poi.unionByName(act).filter(~T.is_blank("nom_commune"))
    counted = names.groupBy("source", "nom_commune").agg(F.count("*").alias("n_rows"))
    known = read_table(spark, data_dir, "communes").select("nom_commune").distinct()
    return counted.join(known, "nom_commune", "left_anti").select("source", "nom_commune", "n_rows")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` POI documents in source order."""
    return ordering.preview(read_table(spark, data_dir, "poi_docs"), n, "src_seq")
