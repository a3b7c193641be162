"""Bulk operations on user accounts: registration, pseudonymisation, patches and role changes.

Each operation takes the current user table and a table of requested changes and returns the
next state (plus rejects), so a batch of any size is one set of joins instead of one
statement per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armorica import presets
from armorica.functions.privacy import is_identifiable
from armorica.operators.ordering import assign_ids
from armorica.session import cut_lineage

USER_COLUMNS = ("user_id", "username", "password_hash", "role_id", "deleted_at", "anonymized",
                "created_at", "updated_at")


@dataclass
class Outcome:
    """Next state of a table together with the changes that were not applied."""

    rows: DataFrame
    rejects: DataFrame


def sanitize_usernames(users: DataFrame) -> DataFrame:
    """Identifiable usernames become 'user_<id>'; ``collides`` marks clashes with another row."""
    out = users.select(
        "user_id",
        F.col("username").alias("username_in"),
        F.when(is_identifiable("username"), F.concat(F.lit("user_"), F.col("user_id").cast("string")))
        .otherwise(F.col("username")).alias("username_out"),
    )
    others = users.select(F.col("user_id").alias("__other"), F.col("username").alias("__name"))
    clash = out.join(others, (out["username_out"] == others["__name"]) & (out["user_id"] != others["__other"]),
                     "left_semi").select("user_id").withColumn("collides", F.lit(True))
    return out.join(clash, "user_id", "left").withColumn(
        "collides", F.coalesce(F.col("collides"), F.lit(False)))


def needs_pseudonym() -> Column:
    """Whether a row is a live, not yet anonymised user with an identifiable name."""
    return (F.col("deleted_at").isNull() & ~F.coalesce(F.col("anonymized"), F.lit(False))
            & F.coalesce(is_identifiable("username"), F.lit(False)))


def pseudonymize_users(users: DataFrame, as_of: datetime = presets.AS_OF, prefix: str = "user") -> Outcome:
    """Live, not yet anonymised users with identifiable names get '<prefix>_<id>'.

    A pseudonym already used by another user is a reject; that user is left unchanged.
    """
    cand = users.withColumn("__pseudo", F.when(needs_pseudonym(), F.concat(F.lit(prefix + "_"), F.col("user_id").cast("string"))))
    names = users.select(F.col("user_id").alias("__other"), F.col("username").alias("__name"))
    clashes = cand.filter(F.col("__pseudo").isNotNull()).join(
        names, (F.col("__pseudo") == F.col("__name")) & (F.col("user_id") != F.col("__other")), "left_semi"
    ).select("user_id", F.col("__pseudo").alias("pseudonym"))
    flagged = cand.join(clashes.select("user_id", F.lit(True).alias("__clash")), "user_id", "left")
    apply = F.col("__pseudo").isNotNull() & F.col("__clash").isNull()
    rows = flagged.select(
        "user_id",
        F.when(apply, F.col("__pseudo")).otherwise(F.col("username")).alias("username"),
        "password_hash", "role_id", "deleted_at",
        F.when(apply, F.lit(True)).otherwise(F.col("anonymized")).alias("anonymized"),
        "created_at",
        F.when(apply, F.lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return Outcome(rows, clashes)


def register_users(users: DataFrame, registrations: DataFrame, as_of: datetime = presets.AS_OF,
                   role_id: int = presets.VISITOR_ROLE_ID, last_id: int | None = None) -> Outcome:
    """Accept registrations (reg_id, username, password_hash) whose username is free.

    A username is taken if any existing user has it (deleted users included) or an earlier
    registration of the batch asked for it.  One without a username is rejected.  Accepted users get
    ids above ``last_id`` (by default the highest present one) in reg_id order, the visitor role and
    fresh timestamps.
    """
    taken = users.select(F.col("username").alias("__u")).distinct()
    first_claim = registrations.groupBy("username").agg(F.min("reg_id").alias("__first"))
    regs = registrations.join(first_claim, "username", "left").join(
        taken, registrations["username"] == taken["__u"], "left")
    reason = (
        F.when(F.coalesce(registrations["username"], F.lit("")) == "", F.lit("username_missing"))
        .when(F.col("__u").isNotNull(), F.lit("username_taken"))
        .when(F.col("reg_id") != F.col("__first"), F.lit("username_repeated_in_batch"))
    )
    judged = regs.withColumn("reason", reason)
    rejects = judged.filter(F.col("reason").isNotNull()).select("reg_id", "username", "reason")
    accepted = judged.filter(F.col("reason").isNull()).select("reg_id", "username", "password_hash")
    start = last_id if last_id is not None else users.agg(F.max("user_id")).first()[0] or 0
    ided = assign_ids(accepted, ["reg_id"], "user_id", start=int(start))
    rows = ided.select(
        "reg_id", "user_id", "username", "password_hash", F.lit(role_id).cast("long").alias("role_id"),
        F.lit(False).alias("anonymized"), F.lit(None).cast("timestamp").alias("deleted_at"),
        F.lit(as_of).alias("created_at"), F.lit(as_of).alias("updated_at"),
    )
    return Outcome(rows, rejects)


def patch_rows(target: DataFrame, changes: DataFrame, key: str, allowed, as_of: datetime,
               touch: str = "updated_at", unique: tuple[str, ...] = ()) -> Outcome:
    """Apply partial updates limited to ``allowed`` columns.

    ``changes`` holds ``key``, a ``set_cols`` array naming the columns it sets, and one column per
    allowed name with the new value.  An empty or null text input is skipped.  Rows with at least one
    applied change get ``touch`` = ``as_of``.  Returned as rejects and not applied are changes for
    unknown keys, all changes for a key that has several, and changes that would make a value of a
    ``unique`` column taken, also by a row whose own change was rejected.
    """
    allowed = [c for c in allowed if c in target.columns]
    ch = changes.select(key, "set_cols", *[F.col(c).alias(f"__new_{c}") for c in allowed if c in changes.columns])
    several = ch.groupBy(key).agg(F.count("*").alias("__n")).filter("__n > 1").select(key)
    ch = ch.join(several, key, "left_anti")
    unmatched = ch.join(target.select(key), key, "left_anti").select(key, F.lit("unknown_key").alias("reason"))
    unmatched = unmatched.unionByName(several.select(key, F.lit("key_repeated").alias("reason")))
    joined = target.join(ch, key, "left")

    def applied(c: str):
        if f"__new_{c}" not in joined.columns:
            return F.lit(False)
        is_set = F.coalesce(F.array_contains(F.col("set_cols"), c), F.lit(False))
        if dict(target.dtypes)[c] == "string":
            is_set = is_set & (F.coalesce(F.col(f"__new_{c}"), F.lit("")) != "")
        return is_set

    present = [c for c in allowed if f"__new_{c}" in joined.columns]
    changes_to = {c: F.when(applied(c), F.col(f"__new_{c}")).otherwise(F.col(c)) for c in present}
    changed = F.greatest(*[applied(c) for c in allowed], F.lit(False))
    rejects = unmatched
    withdrawn = target.select(key).limit(0)
    for u in [c for c in unique if c in present]:
        asked = cut_lineage(joined.select(key, F.col(u).alias("__old"), changes_to[u].alias("__new"), applied(u).alias("__set")), "patch")
        refused = target.select(key).limit(0)
        while True:
            # A refused change leaves its old value taken, which can make another change impossible.
            state = asked.join(refused.withColumn("__no", F.lit(True)), key, "left").select(
                key, (F.col("__set") & F.col("__no").isNull()).alias("__set"),
                F.when(F.col("__no").isNull(), F.col("__new")).otherwise(F.col("__old")).alias("__value"))
            taken = state.groupBy("__value").agg(F.count("*").alias("__n")).filter("__n > 1").select("__value")
            more = cut_lineage(state.filter("__set").join(taken, "__value", "left_semi").select(key), "patch")
            if more.isEmpty():
                break
            refused = refused.unionByName(more)
        rejects = rejects.unionByName(refused.select(key, F.lit(f"{u}_taken").alias("reason")))
        withdrawn = withdrawn.unionByName(refused)
    withdrawn = withdrawn.distinct().withColumn("__no", F.lit(True))
    nxt = joined.join(withdrawn, key, "left").withColumn("__changed", changed & F.col("__no").isNull())
    value = lambda c: F.when(F.col("__changed"), changes_to[c]).otherwise(F.col(c)) if c in changes_to else F.col(c)
    out = nxt.select(*[F.when(F.col("__changed"), F.lit(as_of)).otherwise(value(c)).alias(c) if c == touch else value(c).alias(c)
                       for c in target.columns])
    return Outcome(out, rejects)


def change_roles(roles: DataFrame, users: DataFrame, changes: list[tuple[int, str, int | None, str | None]]) -> Outcome:
    """Create, rename and delete roles, each change seeing the state that the one before left.

    ``changes`` holds change number, action, role id and name.  A name that another role has is
    "taken", a role that any user has is "in_use", and an id without a role is "unmatched".  The
    rejects list the outcome of every change.  Roles are few; of the users only the distinct role
    ids are read here.
    """
    spark, names = roles.sparkSession, dict(roles.select("role_id", "nom_role").collect())
    possible = [*names, *range(max(names, default=0) + 1, max(names, default=0) + len(changes) + 1)]
    used = {r[0] for r in users.filter(F.col("role_id").isin(possible)).select("role_id").distinct().collect()}
    outcomes = []
    for number, action, role_id, name in sorted(changes):
        outcome = "applied"
        if action != "create" and role_id not in names:
            outcome = "unmatched"
        elif action != "delete" and any(n == name and i != role_id for i, n in names.items()):
            outcome = "taken"
        elif action == "delete" and role_id in used:
            outcome = "in_use"
        elif action == "delete":
            del names[role_id]
        else:
            role_id = max(names, default=0) + 1 if action == "create" else role_id
            names[role_id] = name
        outcomes.append((number, role_id, outcome))
    return Outcome(spark.createDataFrame([*names.items()], "role_id long, nom_role string"),
                   spark.createDataFrame(outcomes, "change_no int, role_id long, outcome string"))
