"""Audience views over the catalogue tables: public, provider and privileged.

All views are single declarative plans: the reference data (communes, departments, roles) is
small and fixed-size, so Spark broadcasts it by its measured size, and the big tables
(sites, stops, itineraries, users) are joined by key with shuffles only where both sides grow.
Itinerary stops are nested with one grouped aggregation for all itineraries at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armorica import presets
from armorica.functions.privacy import mask_name_by_kind

SITE_COLUMNS = (
    "site_id", "nom_site", "est_activite", "est_lieu", "description", "latitude", "longitude",
    "commune_id", "prestataire_id", "deleted_at", "created_at", "updated_at", "anonymized",
)

STOP_TYPE = T.ArrayType(T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("ordre_visite", T.IntegerType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
]))


def active_rows(df: DataFrame, col: str = "deleted_at") -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(F.col(col).isNull())


def communes_with_department(communes: DataFrame, departments: DataFrame) -> DataFrame:
    """Communes joined to their department (communes without one are dropped)."""
    return communes.join(departments, "department_id", "inner")


def sites_with_geography(sites: DataFrame, communes: DataFrame, departments: DataFrame,
                         include_deleted: bool = False) -> DataFrame:
    """Sites with commune and department, in both languages; live sites unless asked otherwise."""
    s = sites if include_deleted else active_rows(sites)
    if not include_deleted:
        s = s.drop("deleted_at")
    geo = communes.select(
        "commune_id", "nom_commune", "nom_commune_breton", "code_insee", "label_cite_caractere", "department_id"
    ).join(departments.select("department_id", "nom_department", "nom_department_breton"), "department_id", "inner")
    out = s.join(geo, "commune_id", "inner")
    site_cols = [c for c in sites.columns if c in out.columns]
    return out.select(
        *site_cols, "nom_commune", "nom_commune_breton", "code_insee", "label_cite_caractere",
        "department_id", "nom_department", "nom_department_breton",
    )


def public_sites(sites: DataFrame, communes: DataFrame, departments: DataFrame,
                 show_activity_coordinates: bool = False) -> DataFrame:
    """Public site list: names that look like a person masked by kind, coordinates withheld.

    Places get ``localisation_approximative`` = their commune name.  With
    ``show_activity_coordinates`` activities keep their coordinates.
    """
    g = sites_with_geography(sites, communes, departments)
    keep = F.coalesce(F.col("est_activite"), F.lit(False)) if show_activity_coordinates else F.lit(False)
    return g.select(
        "site_id",
        mask_name_by_kind("nom_site", "site_id", "est_lieu", "est_activite").alias("nom_site"),
        "est_activite", "est_lieu", "commune_id", "nom_commune", "nom_department", "nom_department_breton",
        "description",
        F.lit(None).cast("timestamp").alias("created_at"),
        F.when(F.coalesce(F.col("est_lieu"), F.lit(False)), F.col("nom_commune")).alias("localisation_approximative"),
        F.when(keep, F.col("latitude")).cast("double").alias("latitude"),
        F.when(keep, F.col("longitude")).cast("double").alias("longitude"),
    )


def provider_sites(sites: DataFrame, communes: DataFrame, departments: DataFrame) -> DataFrame:
    """Unmasked live sites with geography, coordinates, provider and timestamps."""
    g = sites_with_geography(sites, communes, departments)
    return g.select(
        "site_id", "nom_site", "est_activite", "est_lieu", "commune_id", "nom_commune", "nom_department",
        "nom_department_breton", "description", "created_at", "latitude", "longitude", "prestataire_id",
        "updated_at",
    )


def roles_table(spark) -> DataFrame:
    """The fixed role table."""
    return spark.createDataFrame([(i, n) for i, n in presets.ROLES], "role_id long, nom_role string")


def users_with_role(users: DataFrame, roles: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Users with their role name, never with the password hash."""
    u = users if include_deleted else active_rows(users)
    return u.join(F.broadcast(roles), "role_id", "inner").select(
        "user_id", "username", "role_id", "nom_role", "anonymized", "created_at", "updated_at"
    )


def itineraries_with_creator(itineraries: DataFrame, users: DataFrame, active_only: bool = False) -> DataFrame:
    """Itinerary headers with the creator's username as ``createur_nom``."""
    it = active_rows(itineraries) if active_only else itineraries
    us = active_rows(users) if active_only else users
    creators = us.select(F.col("user_id").alias("createur_id"), F.col("username").alias("createur_nom"))
    return it.join(creators, "createur_id", "inner").select(
        "parcours_id", "nom_parcours", "createur_id", "createur_nom", "created_at", "updated_at", "deleted_at"
    )


def itinerary_stop_details(stops: DataFrame, sites: DataFrame, communes: DataFrame,
                           departments: DataFrame) -> DataFrame:
    """Every stop with its site, commune and department (deleted sites included)."""
    geo = communes.select("commune_id", "nom_commune", "department_id").join(
        departments.select("department_id", "nom_department"), "department_id", "inner"
    )
    s = sites.select("site_id", "nom_site", "latitude", "longitude", "commune_id").join(geo, "commune_id", "inner")
    return stops.join(s, "site_id", "inner").select(
        "parcours_site_id", "parcours_id", "site_id", "ordre_visite", "nom_site", "latitude", "longitude",
        "nom_commune", "nom_department",
    )


def nest_stops(headers: DataFrame, details: DataFrame, with_coordinates: bool) -> DataFrame:
    """One row per itinerary with its stops ordered by visit order (nulls first), then site id.

    Stops are collected per itinerary by one hash aggregation; an itinerary without stops gets
    an empty list.  An itinerary's stop list is bounded by its own length, not by the data.
    """
    lon = F.col("longitude") if with_coordinates else F.lit(None).cast("double")
    lat = F.col("latitude") if with_coordinates else F.lit(None).cast("double")
    nested = details.groupBy("parcours_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("ordre_visite").alias("k_ordre"), F.col("site_id").alias("k_site"),
            F.col("site_id"), F.col("ordre_visite"), lon.alias("longitude"), lat.alias("latitude"),
        ))).alias("__stops")
    )
    stops = F.transform(
        F.col("__stops"),
        lambda s: F.struct(s["site_id"].alias("site_id"), s["ordre_visite"].alias("ordre_visite"),
                           s["longitude"].alias("longitude"), s["latitude"].alias("latitude")),
    )
    out = headers.join(nested, "parcours_id", "left")
    return out.withColumn("sites", F.coalesce(stops, F.array().cast(STOP_TYPE))).drop("__stops")


def itinerary_view(itineraries: DataFrame, stops: DataFrame, users: DataFrame, sites: DataFrame,
                   communes: DataFrame, departments: DataFrame, privileged: bool,
                   active_only: bool = False) -> DataFrame:
    """Itinerary list with creator name and ordered stops; coordinates only for privileged readers."""
    headers = itineraries_with_creator(itineraries, users, active_only).select(
        "parcours_id", "nom_parcours", "createur_id", "createur_nom"
    )
    s = active_rows(sites) if active_only else sites
    details = itinerary_stop_details(stops, s, communes, departments)
    nested = nest_stops(headers, details, with_coordinates=privileged)
    return nested.select("parcours_id", "nom_parcours", "createur_id", "createur_nom", "sites")


def requested_site_lookup(requests: DataFrame, public: DataFrame) -> DataFrame:
    """Public catalogue rows of the sites referenced by itinerary requests (repeats count once)."""
    keys = (
        requests.select(F.explode("sites").alias("s"))
        .select(F.col("s.site_id").alias("site_id"))
        .filter(F.col("site_id").isNotNull())
        .distinct()
    )
    return public.join(keys, "site_id", "left_semi")
