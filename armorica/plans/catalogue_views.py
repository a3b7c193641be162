"""Jobs that serve the catalogue: audience views, lookups and joins over the stored tables.

Each job takes a SparkSession and the folder holding the catalogue's Parquet tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armorica.operators import views
from armorica.operators.ordering import assign_ids
from armorica.session import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def public_site_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public list of live sites: person-like names masked by kind, coordinates withheld."""
    return views.public_sites(_t(spark, data_dir, "tourist_sites"), _t(spark, data_dir, "communes"),
                              _t(spark, data_dir, "departments"))


def provider_site_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmasked live sites with coordinates, provider and timestamps, for provider accounts."""
    return views.provider_sites(_t(spark, data_dir, "tourist_sites"), _t(spark, data_dir, "communes"),
                                _t(spark, data_dir, "departments"))


def sites_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sites with their commune and department, names in both languages."""
    return views.sites_with_geography(_t(spark, data_dir, "tourist_sites"), _t(spark, data_dir, "communes"),
                                      _t(spark, data_dir, "departments"))


def communes_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes with their department and their position in (department id, name, id) order."""
    j = views.communes_with_department(_t(spark, data_dir, "communes"), _t(spark, data_dir, "departments"))
    cols = ["commune_id", "code_insee", "nom_commune", "nom_commune_breton", "department_id", "nom_department",
            "nom_department_breton"]
    ranked = assign_ids(j.select(*cols), ["department_id", "nom_commune", "commune_id"], "ordinal")
    return ranked.select(*cols, F.col("ordinal").cast("int").alias("ordinal"))


def users_with_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users with their role name, without password hashes."""
    return views.users_with_role(_t(spark, data_dir, "app_users"), views.roles_table(spark))


def itineraries_with_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itinerary headers with the creator's username."""
    return views.itineraries_with_creator(_t(spark, data_dir, "itineraries"), _t(spark, data_dir, "app_users"))


def itinerary_stop_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop with its site, commune and department, for all itineraries at once."""
    return views.itinerary_stop_details(_t(spark, data_dir, "itinerary_stops"), _t(spark, data_dir, "tourist_sites"),
                                        _t(spark, data_dir, "communes"), _t(spark, data_dir, "departments"))


def _itinerary_view(spark: SparkSession, data_dir: str, privileged: bool) -> DataFrame:
    return views.itinerary_view(
        _t(spark, data_dir, "itineraries"), _t(spark, data_dir, "itinerary_stops"), _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "tourist_sites"), _t(spark, data_dir, "communes"), _t(spark, data_dir, "departments"),
        privileged=privileged,
    )


def public_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries with creator name and ordered stops, without coordinates."""
    return _itinerary_view(spark, data_dir, privileged=False)


def admin_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries with creator name and ordered stops, with each stop's site coordinates."""
    return _itinerary_view(spark, data_dir, privileged=True)


def requested_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public catalogue rows of every site referenced by submitted itinerary requests."""
    return views.requested_site_lookup(_t(spark, data_dir, "itinerary_requests"),
                                       public_site_catalogue(spark, data_dir))
