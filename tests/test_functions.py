"""Column functions on small hand-made rows, including awkward ones."""

from datetime import datetime, timezone

import pytest

from armorica.functions import privacy as P
from armorica.functions import text as T


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("raw,want", [
    ("  a b  ", "a b"), ("\t x ", "x"), ("\n", ""), (None, None), ("é  ç", "é  ç"),
])
def test_trim_ws(spark, raw, want):
    assert one(spark, T.trim_ws("v"), raw) == want


@pytest.mark.parametrize("raw,code,commune", [
    ("35000#Rennes", "35000", "Rennes"), ("35000", "35000", None), ("#X", "", "X"), ("a#b#c", "a", "b#c"),
    (None, None, None),
])
def test_split_pair(spark, raw, code, commune):
    c, m = T.split_pair("v")
    row = spark.createDataFrame([(raw,)], "v string").select(c.alias("c"), m.alias("m")).first()
    assert (row["c"], row["m"]) == (code, commune)


def test_category_labels(spark):
    assert one(spark, T.uri_fragments("v"), "u#Museum|v#Park|w#Museum") == "Museum; Park; Museum"
    assert one(spark, T.dedup_tokens(T.uri_fragments("v")), "u#Museum|v#Park|w#Museum") == "Museum; Park"
    assert one(spark, T.uri_fragments("v"), "  ") == "Autre"
    assert one(spark, T.uri_fragments("v"), None) == "Autre"
    assert one(spark, T.uri_fragments("v"), "|") == "; "
    assert one(spark, T.dedup_tokens("v"), None) is None


def test_normalize_text(spark):
    assert one(spark, T.normalize_text("v"), "Canoë-Kayak 35 !") == "canoë kayak"
    assert one(spark, T.normalize_text("v"), None) == ""
    assert one(spark, T.normalize_text("v"), "É  Été") == "é été"


def test_keywords_are_substrings(spark):
    assert one(spark, T.contains_keyword(T.normalize_text("v")), "Médecine") is True
    assert one(spark, T.contains_keyword(T.normalize_text("v")), "Château") is False


@pytest.mark.parametrize("raw,want", [
    ("48.1, -1.7", (48.1, -1.7)), ("48.1,x", (None, None)), ("nan,nan", (None, None)), (" , ", (None, None)),
    ("48.1", (None, None)), ("1,2,3", (None, None)), (None, (None, None)), ("1e2,-.5", (100.0, -0.5)),
])
def test_parse_point(spark, raw, want):
    lat, lon = T.parse_point("v")
    row = spark.createDataFrame([(raw,)], "v string").select(lat.alias("a"), lon.alias("b")).first()
    assert (row["a"], row["b"]) == want


@pytest.mark.parametrize("raw,want", [
    ("VRAI", True), ("yes", True), ("1", True), (" True ", True), ("non", False), ("oui", False), ("y", False),
    ("nan", False), ("", False), (None, False),
])
def test_parse_bool(spark, raw, want):
    assert one(spark, T.parse_bool("v"), raw) is want


UTC = timezone.utc


@pytest.mark.parametrize("raw,want", [
    ("2024-03-01T10:00:00+02:00", datetime(2024, 3, 1, 8, tzinfo=UTC)),
    ("2024-03-01T10:00:00Z", datetime(2024, 3, 1, 10, tzinfo=UTC)),
    ("2024-03-01", datetime(2024, 3, 1, tzinfo=UTC)),
    ("2024-03-01 10:11:12", datetime(2024, 3, 1, 10, 11, 12, tzinfo=UTC)),
    ("01/03/2024 10:11", datetime(2024, 3, 1, 10, 11, tzinfo=UTC)),
    ("31/02/2024 10:11", None), ("01/03/2024", None), ("inconnue", None), ("", None), (None, None),
])
def test_parse_instant(spark, raw, want):
    got = one(spark, T.parse_instant("v"), raw)
    assert (got.astimezone(UTC) if got else None) == want


def test_local_date_as_utc_text_in_any_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            expr = T.utc_iso_text(T.local_date_to_utc("v", "Europe/Paris"))
            assert one(spark, expr, "2024-07-01") == "2024-06-30T22:00:00+00:00"
            assert one(spark, expr, "2024-01-15") == "2024-01-14T23:00:00+00:00"
            assert one(spark, expr, "01/07/2024") is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


# The person names below are made up for the test.
@pytest.mark.parametrize("raw,want", [
    ("Anne Morel", True), ("Grand Aquarium", True), ("ANNE MOREL", False), ("Saint-Malo", False),
    ("Éloïse Morel", True), (None, False),
])
def test_etl_person_pattern(spark, raw, want):
    assert one(spark, P.looks_like_person("v"), raw) is want


def test_serving_pattern_is_ascii_only(spark):
    from armorica import presets

    assert one(spark, P.looks_like_person("v", presets.PERSON_PATTERN_SERVING), "Anne Morel") is True
    assert one(spark, P.looks_like_person("v", presets.PERSON_PATTERN_SERVING), "Éloïse Morel") is False


# The usernames and address below are made up for the test.
@pytest.mark.parametrize("raw,want", [
    ("anne_35", False), ("abc", True), ("Anne35", True), ("a.b@example.org", True), ("a" * 21, True),
    ("abcd\n", True), ("a" * 20, False),
])
def test_identifiable(spark, raw, want):
    assert one(spark, P.is_identifiable("v"), raw) is want


def test_redact(spark):
    # The person name is made up for the test.
    assert one(spark, P.redact_text("v"), None) == "Description non renseignée"
    assert one(spark, P.redact_text("v"), " \t") == "Description non renseignée"
    assert one(spark, P.redact_text("v"), "Par Anne Morel") == "Description disponible sur demande"
    assert one(spark, P.redact_text("v"), "Description non renseignée") == "Description non renseignée"


def test_mask_by_kind(spark):
    # The person name is made up for the test.
    df = spark.createDataFrame(
        [(1, "Anne Morel", True, False), (2, "Anne Morel", False, True), (3, "Anne Morel", False, False),
         (4, "ANNE", True, False)],
        "id long, n string, lieu boolean, act boolean")
    got = [r[0] for r in df.orderBy("id").select(P.mask_name_by_kind("n", "id", "lieu", "act")).collect()]
    assert got == ["Lieu #1", "Activité #2", "Site #3", "ANNE"]


def test_numbers_too_large_are_no_points(spark):
    from armorica.functions.text import parse_point

    lat, lon = parse_point("p")
    row = spark.createDataFrame([("1e999,2",)], "p string").select(lat.alias("lat"), lon.alias("lon")).first()
    assert row["lat"] is None or row["lon"] is None
