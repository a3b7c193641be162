"""Changes to one catalogue follow each other: each sees what the ones before it left."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from armorica import presets
from armorica.plans import catalogue_changes as changes
from armorica.plans import cleaning

SUBMISSION = "submission_id long, nom_site string, description string, commune_id long, prestataire_id long"


@pytest.fixture
def store(spark, sf0001, tmp_path):
    return changes.catalogue_of(spark, sf0001, root=str(tmp_path / "catalogue"))


def highest(store, table, key):
    return store.read(table).agg(F.max(key)).first()[0]


def test_submitted_sites_are_judged_and_numbered(spark, store):
    commune, user, last = highest(store, "communes", "commune_id"), highest(store, "app_users", "user_id"), highest(store, "tourist_sites", "site_id")
    # Made-up submissions.
    rows = [(5, " Phare ", None, commune, None), (2, "Phare", "d", commune, user), (9, "Phare", "d", commune, user), (1, " ", None, commune, None),
            (3, "Quai", None, None, None), (4, "Quai", None, commune + 1, None), (6, "Quai", None, commune, user + 1), (7, None, None, None, None)]
    created = changes.create_sites(store, spark.createDataFrame(rows, SUBMISSION))
    got = {r.submission_id: (r.site_id - last, r.nom_site, r.est_activite, r.prestataire_id, r.created_at == r.updated_at) for r in created.collect()}
    assert got == {2: (1, "Phare", False, user, True), 5: (2, " Phare ", False, None, True), 9: (3, "Phare", False, user, True)}
    assert {r.submission_id: r.reason for r in store.read("rejected_submissions").collect()} == {
        1: "blank_name", 3: "null_commune", 4: "unknown_commune", 6: "unknown_provider", 7: "blank_name"}
    assert store.read("tourist_sites").count() == store.read("tourist_sites", 1).count() + 3
    none = changes.create_sites(store, spark.createDataFrame([], SUBMISSION))
    assert none.count() == 0 and store.current_version() == 3


def test_a_purge_sees_earlier_changes(spark, store):
    asked = spark.createDataFrame([(1, "brand_new", "h")], "reg_id long, username string, password_hash string")
    created = changes.register_users(store, asked).first().user_id
    long_ago = presets.AS_OF - timedelta(days=60)
    changes.soft_delete_users(store, spark.createDataFrame([(created,)], "user_id long"), long_ago)
    report = changes.purge_expired(store)
    assert report.filter(f"entity = 'user' and id = {created} and action = 'purged'").count() == 1
    assert store.read("app_users").filter(f"user_id = {created}").count() == 0
    # The id of the purged user is not given again.
    again = spark.createDataFrame([(1, "brand_new", "h")], "reg_id long, username string, password_hash string")
    assert changes.register_users(store, again).first().user_id == created + 1


def test_renamed_itineraries(spark, store):
    ids = [r.parcours_id for r in store.read("itineraries").orderBy("parcours_id").limit(4).collect()]
    # Made-up edits: one twice, a blank one, an unknown itinerary, and two names for one itinerary.
    edits = [(ids[0], " Tour "), (ids[0], " Tour "), (ids[1], "\u00a0"), (-5, "x"), (ids[2], "a"), (ids[2], "b")]
    seen = changes.update_itineraries(store, spark.createDataFrame(edits, "parcours_id long, nom_parcours string"))
    assert [(r.parcours_id, r.nom_parcours) for r in seen.collect()] == [(ids[0], " Tour ")]
    assert {r.parcours_id: r.reason for r in store.read("refused_edits").collect()} == {
        ids[1]: "blank_name", -5: "unmatched", ids[2]: "several_names"}
    old, new = store.read("itineraries", 1), store.read("itineraries")
    assert new.exceptAll(old).count() == 1 and new.count() == old.count()


def test_audit_counts_of_known_rows(spark):
    # Made-up documents: a repeat, a blank name that is filled, one that is not, and a person's name.
    rows = [(1, "Phare", "x#a", 1.0), (2, "Phare", "x#a", 1.0), (3, None, "x#a", 1.0), (4, " ", "x#b", 2.0), (5, "Anne Martin", "x#b", 3.0)]
    docs = spark.createDataFrame(rows, "src_seq long, nom_site string, type_site string, latitude double").selectExpr(
        "*", "latitude as longitude", "'a text' as description", "'29000#Brest' as code_postal_et_nom_commune", "'2024-01-01' as updated_at")
    audit = {r.measure: r.n for r in cleaning.clean_pois(docs).audit.collect()}
    assert audit == {"input": 5, "repeats_dropped": 1, "names_filled": 1, "nameless_dropped": 1, "masked": 1, "anonymized": 1, "output": 3}
    nothing = {r.n for r in cleaning.clean_pois(docs.limit(0)).audit.collect()}
    assert nothing == {0}
