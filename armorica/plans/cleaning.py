"""Cleaning jobs for the five sources of the catalogue.

Each job is a lazy plan over one source; steps are listed in the order they apply, because the
order is part of the rules (for instance repeats are removed before nameless POIs are filled).
The POI and activity jobs also tell how many rows they dropped, filled and masked.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armorica import presets
from armorica.functions import privacy as P
from armorica.functions import text as T
from armorica.operators import ordering
from armorica.plans.field_jobs import backfill_pair, trimmed_commune_list


@dataclass
class Cleaned:
    """Result of a cleaning job: its rows, and its audit counts (job, measure, n).

    Both come from ``staged``, which also holds the rows dropped last and marks of what was done.
    Once that is stored, counting cleans nothing again.
    """

    job: str
    staged: DataFrame
    columns: tuple
    measures: dict

    @property
    def rows(self) -> DataFrame:
        return self.staged.filter("__kept").select(*self.columns)

    @property
    def audit(self) -> DataFrame:
        counts = self.staged.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(m) for m, n in self.measures.items()])
        listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("n")) for m in self.measures])
        return counts.select(F.lit(self.job).alias("job"), F.explode(listed).alias("m")).select("job", "m.measure", "m.n")

    def stored(self, path: str) -> Cleaned:
        """The same result, written to ``path`` and read back."""
        self.staged.write.parquet(path)
        return replace(self, staged=self.staged.sparkSession.read.parquet(path))


# --------------------------------------------------------------------------- commune list

@dataclass
class CommuneReference:
    """Official communes (one per code) and their numbered departments."""

    communes: DataFrame
    departments: DataFrame


def normalize_commune_list(commune_list: DataFrame) -> CommuneReference:
    """Trimmed official list: one department per code, one commune per code, first line wins.

    Departments are numbered 1, 2, ... in order of each code's first line and named by that
    line, so a later line with another department name does not rename it.
    """
    rows = trimmed_commune_list(commune_list).filter(~T.is_blank("code_department") & ~T.is_blank("code_commune"))
    dep_first = ordering.dedup_first(rows.select("line_no", "code_department", "nom_department"),
                                     ["code_department"], "line_no")
    departments = ordering.assign_ids(dep_first, ["line_no"], "department_id").select(
        "department_id", "code_department", "nom_department")
    com_first = ordering.dedup_first(rows, ["code_commune"], "line_no")
    communes = com_first.drop("nom_department").join(departments, "code_department", "inner").select(
        "code_commune", "nom_commune", "code_department", "nom_department", "department_id")
    return CommuneReference(communes, departments)


def clean_communes(reference: CommuneReference) -> DataFrame:
    """Commune extract (code_insee, nom_commune, nom_department) used to enrich sites."""
    c = reference.communes
    return c.select(
        F.col("code_commune").alias("code_insee"),
        F.coalesce(T.trim_ws("nom_commune"), F.lit(presets.UNKNOWN_NAME)).alias("nom_commune"),
        F.coalesce(T.trim_ws("nom_department"), F.lit(presets.UNKNOWN_NAME)).alias("nom_department"),
    )


def drop_placeholder_column(rows: DataFrame, col: str, placeholders=presets.CODE_PLACEHOLDERS) -> DataFrame:
    """Drop ``col`` when the table is non-empty and every value is a placeholder; rows stay.

    A null is not a placeholder, so a column holding nulls is kept.  The decision is one
    aggregation (two counts); the rows themselves are not touched.
    """
    is_real = ~F.coalesce(F.col(col).isin(*placeholders), F.lit(False))
    stats = rows.agg(F.count("*").alias("n"), F.count_if(is_real).alias("real")).first()
    if stats["n"] > 0 and stats["real"] == 0:
        return rows.drop(col)
    return rows


# --------------------------------------------------------------------------- web sources

def clean_labels(label_rows: DataFrame) -> DataFrame:
    """Heritage labels: trimmed, blank names 'Inconnu', one row per code (first listed wins)."""
    t = label_rows.select(
        "fetch_id", "item_pos", T.trim_ws("code_insee").alias("code_insee"),
        T.trim_ws("nom_commune").alias("nom_commune"),
    ).withColumn("nom_commune", F.when(T.is_blank("nom_commune"), F.lit(presets.UNKNOWN_NAME))
                 .otherwise(F.col("nom_commune")))
    t = t.filter(~T.is_blank("code_insee"))
    first = ordering.dedup_first(t, ["code_insee"], ["fetch_id", "item_pos"])
    return first.select("code_insee", "nom_commune", F.lit(True).alias("label_cite_caractere"))


def clean_translations(pairs: DataFrame, departments_per_page: int = presets.TRANSLATION_DEPARTMENT_ITEMS) -> DataFrame:
    """Breton names split into commune and department rows; a page's last items are departments.

    Rows whose four name columns repeat an earlier row (by fetch_id, item_pos) are dropped.
    """
    flagged = ordering.split_tail(pairs, departments_per_page, "item_pos", "fetch_id", "__is_dep")
    nom, bzh = T.trim_ws("nom"), T.trim_ws("nom_breton")
    dep = F.col("__is_dep")
    rows = flagged.select(
        "fetch_id", "item_pos",
        F.when(~dep, nom).alias("nom_commune"), F.when(~dep, bzh).alias("nom_commune_breton"),
        F.when(dep, nom).alias("nom_department"), F.when(dep, bzh).alias("nom_department_breton"),
    )
    names = ["nom_commune", "nom_commune_breton", "nom_department", "nom_department_breton"]
    return ordering.distinct_rows(rows, names, ["fetch_id", "item_pos"]).select("fetch_id", "item_pos", *names)


# --------------------------------------------------------------------------- POI documents

POI_COLUMNS = ("src_seq", "nom_site", "description", "latitude", "longitude", "code_insee", "nom_commune",
               "updated_at", "created_at", "anonymized", "est_activite", "est_lieu")


def classify(name) -> tuple:
    """(est_activite, est_lieu) from the normalised name's activity keywords."""
    act = T.contains_keyword(T.normalize_text(name))
    return act, ~act


def poi_prepared(docs: DataFrame, as_of: datetime) -> DataFrame:
    """Row-local POI steps: split the commune field, label categories, parse dates, defaults."""
    code, commune = T.split_pair("code_postal_et_nom_commune", "#")
    ts = T.parse_timestamp("updated_at", as_of)
    return docs.select(
        "src_seq", "nom_site", "description",
        F.coalesce(T.nan_to_null("latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(T.nan_to_null("longitude"), F.lit(0.0)).alias("longitude"),
        F.coalesce(code, F.lit(presets.UNKNOWN_CODE)).alias("code_insee"),
        F.coalesce(commune, F.lit(presets.UNKNOWN_NAME)).alias("nom_commune"),
        T.uri_fragments("type_site").alias("cats"),
        ts.alias("updated_at"), ts.alias("created_at"),
    )


POI_REPEAT_KEY = ("nom_site", "cats", "latitude", "longitude")
POI_GROUP_KEY = ("cats", "latitude", "longitude")


def poi_finish(named: DataFrame) -> DataFrame:
    """Mask, redact and classify POI rows that have their final name."""
    out = named.withColumns({
        "anonymized": P.flag_person_names(["nom_site", "description"]), "__masked": P.looks_like_person("nom_site"),
        "nom_site": P.mask_name("nom_site", "src_seq", presets.POI_MASK_LABEL),
        "description": P.redact_text("description"),
    })
    act, lieu = classify("nom_site")
    return out.withColumns({"est_activite": act, "est_lieu": lieu})


def clean_pois(docs: DataFrame, as_of: datetime = presets.AS_OF, keep_categories: bool = False) -> Cleaned:
    """Clean POI documents.

    Steps: split the commune field (null code '00000', null commune 'Inconnu'); label categories;
    parse dates (run day as fallback); null coordinates become 0; keep the first document per
    (name, categories, coordinates); give blank names the group's first name; drop rows still
    blank; flag and mask person names; redact descriptions; classify activity versus place.
    The category labels are used for the steps and then dropped, unless ``keep_categories``
    asks for them as a ``categories`` column.
    """
    prepared = poi_prepared(docs, as_of)
    first = ordering.dedup_first(prepared, POI_REPEAT_KEY, "src_seq", counts={"__copies": F.count(F.lit(1))})
    blank = T.is_blank("nom_site")
    filled = ordering.fill_from_group(first, "nom_site", POI_GROUP_KEY, "src_seq", blank, filled_flag="__filled")
    finished = poi_finish(filled.withColumn("__kept", ~T.is_blank("nom_site")))
    extra = [F.col("cats").alias("categories")] if keep_categories else []
    marks = ["__kept", "__copies", "__filled", "__masked"]
    return Cleaned("clean_pois", finished.select(*POI_COLUMNS, *extra, *marks), (*POI_COLUMNS, *(["categories"] if extra else [])), {
        "input": F.sum("__copies"),
        "repeats_dropped": F.sum(F.expr("__copies - 1")),
        "names_filled": F.count_if("__filled"),
        "nameless_dropped": F.count_if(F.expr("not __kept")),
        "masked": F.count_if(F.expr("__kept and __masked")),
        "anonymized": F.count_if(F.expr("__kept and anonymized")),
        "output": F.count_if("__kept"),
    })


# --------------------------------------------------------------------------- activity feed

ACTIVITY_COLUMNS = {
    "Updated": "updated_at",
    "SyndicObjectName": "nom_site",
    "GmapLatitude": "latitude",
    "GmapLongitude": "longitude",
    "DetailIDENTADRESSEINSEE": "code_insee",
    "DetailIDENTADRESSECOMMUNE": "nom_commune",
    "DetailIDENTCATEGORIEACTSPORT": "act_sport",
    "DetailIDENTCATEGORIEACTCULT": "act_cult",
    "DetailIDENTDESCRIPTIONCOMMERCIALE": "description",
    "point_geo": "point_geo",
}
ACTIVITY_USED = tuple(ACTIVITY_COLUMNS.values())


def activity_columns(feed: DataFrame) -> DataFrame:
    """The ten used columns of the activity feed under their working names, plus src_seq."""
    out = feed.select("src_seq", *[F.col(src).alias(dst) for src, dst in ACTIVITY_COLUMNS.items()])
    return out.withColumns({"latitude": T.nan_to_null("latitude"), "longitude": T.nan_to_null("longitude")})


ACTIVITY_OUTPUT = ("src_seq", "nom_site", "description", "latitude", "longitude", "code_insee", "nom_commune",
                   "updated_at", "created_at", "est_activite", "anonymized")


def activity_located(rows: DataFrame) -> DataFrame:
    """Row-local activity steps: default commune, backfill coordinates (flag ``__backfilled``)."""
    lat, lon, done = backfill_pair("latitude", "longitude", "point_geo")
    return rows.withColumns({
        "nom_commune": F.coalesce(F.col("nom_commune"), F.lit(presets.UNKNOWN_NAME)),
        "latitude": lat, "longitude": lon, "__backfilled": done,
    })


def activity_finish(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Mask, redact and date activity rows that survived the drops."""
    ts = T.parse_timestamp("updated_at", as_of)
    return rows.withColumns({
        "anonymized": P.flag_person_names(["nom_site", "description"]), "__masked": P.looks_like_person("nom_site"),
        "nom_site": P.mask_name("nom_site", F.col("src_seq") + 1, presets.ACTIVITY_MASK_LABEL),
        "description": P.redact_text("description"),
        "est_activite": F.lit(True),
    }).withColumns({"updated_at": ts}).withColumn("created_at", F.col("updated_at"))


def clean_activities(rows: DataFrame, as_of: datetime = presets.AS_OF) -> Cleaned:
    """Clean activity rows (the ten used columns plus src_seq).

    Steps: null commune 'Inconnu'; backfill coordinates from the point text; drop rows without a
    coordinate (zeros stay); drop exact repeats of an earlier line; flag and mask person names;
    redact descriptions; parse dates (run day as fallback).
    """
    located = activity_located(rows)
    unique = ordering.dedup_first(located, ACTIVITY_USED, "src_seq", counts={
        "__copies": F.count(F.lit(1)), "__backfills": F.count_if("__backfilled")})
    unique = unique.withColumn("__kept", F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    finished = activity_finish(unique, as_of)
    return Cleaned("clean_activities", finished.select(*ACTIVITY_OUTPUT, "__kept", "__copies", "__backfills", "__masked"), ACTIVITY_OUTPUT, {
        "input": F.sum("__copies"),
        "coords_backfilled": F.sum("__backfills"),
        "unlocated_dropped": F.sum(F.expr("if(__kept, 0, __copies)")),
        "repeats_dropped": F.sum(F.expr("if(__kept, __copies - 1, 0)")),
        "masked": F.count_if(F.expr("__kept and __masked")),
        "anonymized": F.count_if(F.expr("__kept and anonymized")),
        "output": F.count_if("__kept"),
    })
