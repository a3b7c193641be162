"""Catalogue maintenance on small made-up tables: key rules, rejects and purges."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from armorica.operators import accounts as A

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
OLD = AS_OF - timedelta(days=31)
EDGE = AS_OF - timedelta(days=30)

USERS = "user_id long, username string, password_hash string, role_id long, deleted_at timestamp, " \
        "anonymized boolean, created_at timestamp, updated_at timestamp"
SITES = "site_id long, nom_site string, prestataire_id long, deleted_at timestamp"
ITS = "parcours_id long, nom_parcours string, createur_id long, deleted_at timestamp"
STOPS = "parcours_site_id long, parcours_id long, site_id long, ordre_visite int"


def users(spark, rows):
    return spark.createDataFrame([(i, n, "h", r, d, a, AS_OF, AS_OF) for i, n, r, d, a in rows], USERS)

def test_role_changes_follow_each_other(spark):
    u = users(spark, [(1, "a", 1, None, False), (2, "b", 2, OLD, False)])
    roles = spark.createDataFrame([(1, "admin"), (2, "visitor"), (3, "provider")], "role_id long, nom_role string")
    res = A.change_roles(roles, u, [
        (1, "create", None, "guide"), (2, "create", None, "admin"), (3, "rename", 2, "reader"), (4, "rename", 3, "guide"),
        (5, "delete", 2, None), (6, "delete", 4, None), (7, "delete", 9, None), (8, "create", None, "visitor")])
    assert sorted(map(tuple, res.rejects.collect())) == [
        (1, 4, "applied"), (2, None, "taken"), (3, 2, "applied"), (4, 3, "taken"), (5, 2, "in_use"), (6, 4, "applied"),
        (7, 9, "unmatched"), (8, 4, "applied")]
    assert dict(res.rows.collect()) == {1: "admin", 2: "reader", 3: "provider", 4: "visitor"}


def test_register_and_patch_users(spark):
    u = users(spark, [(1, "anne", 2, OLD, False), (2, "bob", 2, None, False)])
    regs = spark.createDataFrame([(10, "anne", "h"), (11, "carl", "h"), (12, "carl", "h"), (13, "Dora", "h")],
                                 "reg_id long, username string, password_hash string")
    res = A.register_users(u, regs, AS_OF)
    assert sorted((r["reg_id"], r["user_id"], r["role_id"]) for r in res.rows.collect()) == [(11, 3, 2), (13, 4, 2)]
    assert {r["reg_id"] for r in res.rejects.collect()} == {10, 12}
    ch = spark.createDataFrame([(1, "bob", None, ["username"]), (2, "", None, ["username"]),
                                (2, None, 3, ["role_id"]), (9, "x", None, ["username"])],
                               "user_id long, username string, role_id long, set_cols array<string>")
    ch = ch.groupBy("user_id").agg(F.max("username").alias("username"), F.max("role_id").alias("role_id"),
                                   F.flatten(F.collect_list("set_cols")).alias("set_cols"))
    out = A.patch_rows(u, ch, "user_id", ["username", "role_id"], AS_OF, unique=("username",))
    rows = {r["user_id"]: (r["username"], r["role_id"]) for r in out.rows.collect()}
    assert rows == {1: ("anne", 2), 2: ("bob", 3)}
    assert {(r["user_id"], r["reason"]) for r in out.rejects.collect()} == {(9, "unknown_key"), (1, "username_taken")}


def test_pseudonymize_skips_collisions(spark):
    u = users(spark, [(1, "Anne Morel", 2, None, False), (2, "user_1", 2, None, False),
                      (3, "a.b@example.org", 2, None, False), (4, "Old Name", 2, OLD, False),
                      (5, "Done Name", 2, None, True)])
    res = A.pseudonymize_users(u, AS_OF)
    got = {r["user_id"]: (r["username"], r["anonymized"]) for r in res.rows.collect()}
    assert got == {1: ("Anne Morel", False), 2: ("user_1", False), 3: ("user_3", True), 4: ("Old Name", False),
                   5: ("Done Name", True)}
    assert [r["user_id"] for r in res.rejects.collect()] == [1]


def test_patches_that_depend_on_each_other(spark):
    u = users(spark, [(1, "a", 2, OLD, False), (2, "b", 2, OLD, False), (3, "c", 2, OLD, False), (4, "d", 2, OLD, False)])
    ch = spark.createDataFrame([(1, "b"), (3, "a"), (4, "x"), (4, "y"), (2, None)], "user_id long, username string")
    ch = ch.withColumn("set_cols", F.array(F.lit("username")))
    out = A.patch_rows(u, ch, "user_id", ["username"], AS_OF, unique=("username",))
    # 1 cannot become b, so a stays taken for 3; of two changes for 4 neither counts; a null name is skipped.
    assert sorted((r["user_id"], r["username"]) for r in out.rows.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert {(r["user_id"], r["reason"]) for r in out.rejects.collect()} == {
        (1, "username_taken"), (3, "username_taken"), (4, "key_repeated")}


def test_registration_needs_a_username(spark):
    regs = spark.createDataFrame([(1, None, "h"), (2, "", "h"), (3, "new", "h")], "reg_id long, username string, password_hash string")
    res = A.register_users(users(spark, [(1, "anne", 2, OLD, False)]), regs, AS_OF)
    assert [r["username"] for r in res.rows.collect()] == ["new"]
    assert {r["reason"] for r in res.rejects.collect()} == {"username_missing"}
