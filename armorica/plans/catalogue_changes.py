"""Changes to a catalogue in use: each reads its current version and publishes the next one.

``catalogue_of`` opens a catalogue over tables that already lie in a data folder; later changes build
on earlier ones as long as they are given the same ``CatalogStore``.  What a change refused is stored as a
report of its version.  Creations append to their tables, all other tables of the catalogue are carried over.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armorica import presets
from armorica.operators import accounts as A
from armorica.operators import maintenance as M
from armorica.operators import views
from armorica.session import run_dir, table_path
from armorica.sources.versions import CatalogStore, Change

CATALOGUE_TABLES = ("departments", "communes", "tourist_sites", "app_users", "itineraries", "itinerary_stops")


def catalogue_of(spark: SparkSession, data_dir: str, tables=CATALOGUE_TABLES, root: str | None = None) -> CatalogStore:
    """A catalogue under ``root`` whose next version has the tables of a data folder, which are not copied."""
    store = CatalogStore(spark, root or run_dir(spark, "catalogue"))
    change = store.change()
    for name in tables:
        change.adopt(name, table_path(data_dir, name))
    change.publish()
    return store


# --------------------------------------------------------------------------- creations

def create_sites(store: CatalogStore, submissions: DataFrame, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Append submitted sites; returns them with their ids."""
    change = store.change()
    created, rejects = M.create_sites(submissions, change.read("communes"), change.read("app_users"),
                                      change.last_id("tourist_sites"), as_of)
    change.report("rejected_submissions", rejects)
    change.append("tourist_sites", created.drop("submission_id"))
    change.publish()
    return created


def register_users(store: CatalogStore, registrations: DataFrame, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Append the accounts of accepted registrations; returns them with their ids."""
    change = store.change()
    res = A.register_users(change.read("app_users"), registrations, as_of, last_id=change.last_id("app_users"))
    change.report("rejected_registrations", res.rejects)
    change.append("app_users", res.rows.drop("reg_id"))
    change.publish()
    return res.rows


def create_itineraries(store: CatalogStore, requests: DataFrame, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Append accepted itinerary requests as headers and stops; returns the headers with their stops."""
    change = store.change()
    res = M.create_itineraries(requests, change.read("app_users"), change.read("tourist_sites"),
                               change.last_id("itineraries"), change.last_id("itinerary_stops"), as_of)
    change.report("rejected_requests", res.rejects)
    change.append("itineraries", res.itineraries.drop("request_id", "sites").withColumn("deleted_at", F.lit(None).cast("timestamp")))
    change.append("itinerary_stops", res.stops)
    change.publish()
    return res.itineraries


# --------------------------------------------------------------------------- edits

def patch_users(store: CatalogStore, changes: DataFrame, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Apply user patches (allow-listed columns only); returns the user table."""
    change = store.change()
    res = A.patch_rows(change.read("app_users"), changes, "user_id", presets.USER_PATCH_COLUMNS, as_of, unique=("username",))
    change.report("rejected_changes", res.rejects)
    users = change.replace("app_users", res.rows)
    change.publish()
    return users


def update_itineraries(store: CatalogStore, edits: DataFrame) -> DataFrame:
    """Rename itineraries; returns each renamed one as administrators see it, with its ordered stops."""
    change = store.change()
    res = M.rename_itineraries(change.read("itineraries"), edits)
    refused = change.report("refused_edits", res.rejects)
    renamed = change.replace("itineraries", res.rows).join(edits.select("parcours_id"), "parcours_id", "left_semi").join(
        refused.select("parcours_id"), "parcours_id", "left_anti")
    stops = change.read("itinerary_stops").join(renamed.select("parcours_id"), "parcours_id", "left_semi")
    view = views.itinerary_view(renamed, stops, *(change.read(t) for t in ("app_users", "tourist_sites", "communes", "departments")),
                                privileged=True)
    change.publish()
    return view


def soft_delete_users(store: CatalogStore, keys: DataFrame, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Stamp deleted_at on the keyed users; returns the user table."""
    change = store.change()
    users = change.alter("app_users", "user_id", keys, {"deleted_at": F.lit(as_of)})
    change.publish()
    return users


def change_roles(store: CatalogStore, changes: list) -> DataFrame:
    """Change roles under the key rules; returns each change's outcome."""
    change = store.change()
    roles = change.read("roles") if "roles" in change.tables else views.roles_table(store.spark)
    res = A.change_roles(roles, change.read("app_users"), changes)
    change.replace("roles", res.rows)
    outcomes = change.report("role_changes", res.rejects)
    change.publish()
    return outcomes


def rekey_sites(store: CatalogStore, id_map: DataFrame) -> DataFrame:
    """Change site ids and carry them to the stops; returns the stop table."""
    change = store.change()
    out = M.rekey(change.read("tourist_sites"), {"itinerary_stops": (change.read("itinerary_stops"), "site_id")}, "site_id", id_map)
    change.replace("tourist_sites", out["__parent"])
    stops = change.replace("itinerary_stops", out["itinerary_stops"])
    change.publish()
    return stops


# --------------------------------------------------------------------------- deletions and privacy

def delete_itineraries(store: CatalogStore, keys: DataFrame) -> DataFrame:
    """Hard-delete itineraries with their stops; returns the stop table."""
    change = store.change()
    gone = change.report("delete_report", M.delete_itineraries(change.read("itineraries"), change.read("itinerary_stops"), keys).report)
    change.alter("itineraries", "parcours_id", gone.select("parcours_id"))
    stops = change.alter("itinerary_stops", "parcours_id", gone.select("parcours_id"))
    change.publish()
    return stops


def delete_sites(store: CatalogStore, keys: DataFrame) -> DataFrame:
    """Hard-delete sites with their stops; returns how many stops went with each."""
    change = store.change()
    report = change.report("delete_report", M.delete_sites(change.read("tourist_sites"), change.read("itinerary_stops"), keys).report)
    for table in ("tourist_sites", "itinerary_stops"):
        change.alter(table, "site_id", report.select("site_id"))
    change.publish()
    return report


def delete_users(store: CatalogStore, keys: DataFrame) -> DataFrame:
    """Hard-delete users under the key rules; returns each user's outcome."""
    change = store.change()
    res = M.delete_users(change.read("app_users"), change.read("itineraries"), change.read("tourist_sites"), keys)
    report = change.report("delete_report", res.report)
    gone = report.filter("outcome = 'deleted'").select("user_id")
    change.alter("app_users", "user_id", gone)
    change.alter("tourist_sites", "prestataire_id", gone, {"prestataire_id": F.lit(None)})
    change.publish()
    return report


def _pseudonymize(change: Change, as_of: datetime) -> DataFrame:
    """Pseudonymise the users of a change; returns the numbers of changed and colliding users."""
    users = change.read("app_users")
    res = A.pseudonymize_users(users, as_of)
    refused = change.report("colliding_pseudonyms", res.rejects).count()
    changed = users.filter(A.needs_pseudonym()).count() - refused
    change.replace("app_users", res.rows)
    return change.store.spark.createDataFrame([("user", "pseudonymised", changed), ("user", "collision", refused)],
                                              "entity string, action string, n long")


def _purge(change: Change, as_of: datetime, days: int) -> DataFrame:
    """Purge what expired from the tables of a change; returns the rows touched by each action.

    The report is worked out and stored first, and then says which rows go.
    """
    res = M.purge_expired(*(change.read(t) for t in ("itineraries", "itinerary_stops", "tourist_sites", "app_users")), as_of, days)
    report = change.report("purge_report", res.report)
    ids = lambda entity, action: report.filter((F.col("entity") == entity) & (F.col("action") == action)).select("id")
    # Where an id is repeated, a row with it that did not expire stays.
    expired = f"deleted_at < timestamp'{(as_of - timedelta(days=days)).isoformat()}'"
    for entity, table, key in (("itinerary", "itineraries", "parcours_id"), ("site", "tourist_sites", "site_id"), ("user", "app_users", "user_id")):
        change.alter(table, key, ids(entity, "purged"), where=expired)
    change.alter("itinerary_stops", "parcours_site_id", ids("stop", "purged"))
    change.alter("tourist_sites", "site_id", ids("site_provider", "cleared"), {"prestataire_id": F.lit(None)})
    return report.groupBy("entity", "action").agg(F.count("*").alias("n"))


def pseudonymize_users(store: CatalogStore, as_of: datetime = presets.AS_OF) -> DataFrame:
    """Pseudonymise identifiable live users; returns the user table."""
    change = store.change()
    change.report("pseudonym_counts", _pseudonymize(change, as_of))
    change.publish()
    return change.read("app_users")


def purge_expired(store: CatalogStore, as_of: datetime = presets.AS_OF, days: int = presets.RETENTION_DAYS) -> DataFrame:
    """Hard-delete what was soft-deleted more than ``days`` ago; returns every row that was touched."""
    change = store.change()
    change.report("purge_counts", _purge(change, as_of, days))
    change.publish()
    return change.read("purge_report")


PRIVACY_ACTIONS = (("user", "pseudonymised"), ("user", "collision"), *M.PURGE_ACTIONS)


def privacy_maintenance(store: CatalogStore, as_of: datetime = presets.AS_OF, days: int = presets.RETENTION_DAYS) -> DataFrame:
    """Pseudonymise identifiable users, then purge expired records; returns the rows touched by each action."""
    change = store.change()
    counts = _pseudonymize(change, as_of).unionByName(_purge(change, as_of, days))
    actions = store.spark.createDataFrame(list(PRIVACY_ACTIONS), "entity string, action string")
    counts = change.report("action_counts", actions.join(counts, ["entity", "action"], "left").fillna(0, ["n"]))
    change.publish()
    return counts
