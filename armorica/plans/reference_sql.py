"""Reference SQL (DuckDB dialect) that states what some jobs return, over the same tables.

Each constant is named for what it computes and is compared with the Spark job in the tests.
Tables are registered as views under their own names.  DuckDB's regular expressions are RE2,
whose ``\\s`` is ASCII only, so Unicode whitespace is spelled out as a class.
"""

from armorica import presets

# Unicode White_Space plus U+001C-U+001F, as an RE2 character class.
WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
PERSON_ETL = rf"[A-ZÀ-Ÿ][a-zà-ÿ]+{WS}+[A-ZÀ-Ÿ][a-zà-ÿ]+"
PERSON_SERVING = rf"[A-Z][a-z]+{WS}+[A-Z][a-z]+"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '\A{WS}+|{WS}+\z', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR length({_trim(x)}) = 0)"


def _match(x: str, pattern: str = PERSON_ETL) -> str:
    return f"coalesce(regexp_matches({x}, '{pattern}'), false)"


def _keywords() -> str:
    import re

    return "|".join(re.escape(k) for k in presets.ACTIVITY_KEYWORDS)


def _normalize(x: str) -> str:
    spaced = rf"regexp_replace(lower({x}), '[^a-z{presets.FRENCH_LETTERS}\t\n\x{{0b}}\f\r\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]', ' ', 'g')"
    collapsed = f"regexp_replace({spaced}, '{WS}+', ' ', 'g')"
    return f"coalesce({_trim(collapsed)}, '')"


_GEO = """
FROM tourist_sites s
JOIN communes c ON c.commune_id = s.commune_id
JOIN departments d ON d.department_id = c.department_id
"""

# Public site list: live sites with commune and department, person-like names masked by kind.
PUBLIC_SITE_CATALOGUE = f"""
SELECT s.site_id,
       CASE WHEN {_match('s.nom_site', PERSON_SERVING)} THEN
            CASE WHEN coalesce(s.est_lieu, false) THEN 'Lieu #'
                 WHEN coalesce(s.est_activite, false) THEN 'Activité #'
                 ELSE 'Site #' END || CAST(s.site_id AS VARCHAR)
            ELSE s.nom_site END AS nom_site,
       s.est_activite, s.est_lieu, s.commune_id, c.nom_commune, d.nom_department, d.nom_department_breton,
       s.description, CAST(NULL AS TIMESTAMP) AS created_at,
       CASE WHEN coalesce(s.est_lieu, false) THEN c.nom_commune END AS localisation_approximative,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
{_GEO}
WHERE s.deleted_at IS NULL
"""

# Unmasked live sites with coordinates, provider and timestamps.
PROVIDER_SITE_CATALOGUE = f"""
SELECT s.site_id, s.nom_site, s.est_activite, s.est_lieu, s.commune_id, c.nom_commune, d.nom_department,
       d.nom_department_breton, s.description, s.created_at, s.latitude, s.longitude, s.prestataire_id, s.updated_at
{_GEO}
WHERE s.deleted_at IS NULL
"""

# Live sites with commune and department columns in both languages.
SITES_WITH_GEOGRAPHY = f"""
SELECT s.site_id, s.nom_site, s.est_activite, s.est_lieu, s.description, s.latitude, s.longitude, s.commune_id,
       s.prestataire_id, s.created_at, s.updated_at, s.anonymized, c.nom_commune, c.nom_commune_breton,
       c.code_insee, c.label_cite_caractere, d.department_id, d.nom_department, d.nom_department_breton
{_GEO}
WHERE s.deleted_at IS NULL
"""

# Every stop with its site, commune and department (deleted sites included).
ITINERARY_STOP_DETAILS = f"""
SELECT p.parcours_site_id, p.parcours_id, p.site_id, p.ordre_visite, s.nom_site, s.latitude, s.longitude,
       c.nom_commune, d.nom_department
FROM itinerary_stops p
JOIN tourist_sites s ON s.site_id = p.site_id
JOIN communes c ON c.commune_id = s.commune_id
JOIN departments d ON d.department_id = c.department_id
"""

# Live users with their role name.
USERS_WITH_ROLE = """
SELECT u.user_id, u.username, u.role_id, r.nom_role, u.anonymized, u.created_at, u.updated_at
FROM app_users u
JOIN (VALUES (1, 'admin'), (2, 'visiteur'), (3, 'prestataire')) r(role_id, nom_role) ON r.role_id = u.role_id
WHERE u.deleted_at IS NULL
"""

# Itinerary headers with the creator's username.
ITINERARIES_WITH_CREATOR = """
SELECT i.parcours_id, i.nom_parcours, i.createur_id, u.username AS createur_nom, i.created_at, i.updated_at,
       i.deleted_at
FROM itineraries i JOIN app_users u ON u.user_id = i.createur_id
"""

# Communes with their department and ordinal in (department id, name, id) order.
COMMUNES_WITH_DEPARTMENT = """
SELECT c.commune_id, c.code_insee, c.nom_commune, c.nom_commune_breton, c.department_id, d.nom_department,
       d.nom_department_breton,
       CAST(row_number() OVER (ORDER BY c.department_id, c.nom_commune COLLATE "C", c.commune_id) AS INTEGER) AS ordinal
FROM communes c JOIN departments d ON d.department_id = c.department_id
"""


def _itineraries(with_coordinates: bool) -> str:
    lon = "s.longitude" if with_coordinates else "CAST(NULL AS DOUBLE)"
    lat = "s.latitude" if with_coordinates else "CAST(NULL AS DOUBLE)"
    return f"""
WITH stops AS (
  SELECT p.parcours_id, p.site_id, p.ordre_visite, {lon} AS longitude, {lat} AS latitude
  FROM itinerary_stops p
  JOIN tourist_sites s ON s.site_id = p.site_id
  JOIN communes c ON c.commune_id = s.commune_id
  JOIN departments d ON d.department_id = c.department_id
), nested AS (
  SELECT parcours_id,
         list({{'site_id': site_id, 'ordre_visite': ordre_visite, 'longitude': longitude, 'latitude': latitude}}
              ORDER BY ordre_visite ASC NULLS FIRST, site_id ASC) AS sites
  FROM stops GROUP BY parcours_id
)
SELECT i.parcours_id, i.nom_parcours, i.createur_id, u.username AS createur_nom,
       coalesce(n.sites, []) AS sites
FROM itineraries i
JOIN app_users u ON u.user_id = i.createur_id
LEFT JOIN nested n ON n.parcours_id = i.parcours_id
"""


# Itineraries with creator and ordered stops, without coordinates.
PUBLIC_ITINERARIES = _itineraries(False)

# Itineraries with creator and ordered stops, with site coordinates.
ADMIN_ITINERARIES = _itineraries(True)

# Public catalogue rows of the sites named in itinerary requests.
REQUESTED_SITE_LOOKUP = f"""
WITH keys AS (
  SELECT DISTINCT x.site_id FROM (SELECT unnest(sites) AS x FROM itinerary_requests) WHERE x.site_id IS NOT NULL
)
SELECT p.* FROM ({PUBLIC_SITE_CATALOGUE}) p WHERE p.site_id IN (SELECT site_id FROM keys)
"""

# 'code#commune' split at the first '#'.
SPLIT_CODE_COMMUNE = """
SELECT src_seq,
       CASE WHEN strpos(code_postal_et_nom_commune, '#') > 0
            THEN substr(code_postal_et_nom_commune, 1, strpos(code_postal_et_nom_commune, '#') - 1)
            ELSE code_postal_et_nom_commune END AS code,
       CASE WHEN strpos(code_postal_et_nom_commune, '#') > 0
            THEN substr(code_postal_et_nom_commune, strpos(code_postal_et_nom_commune, '#') + 1) END AS commune
FROM poi_docs
"""

# Normalised site names for keyword matching.
NORMALIZE_SITE_NAMES = f"""
SELECT src_seq, {_normalize('nom_site')} AS nom_clean FROM poi_docs
"""

_NUM = rf"^{WS}*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?{WS}*$"

# 'lat,lon' text parsed into two numbers, both or neither.
PARSE_POINTS = f"""
WITH p AS (
  SELECT src_seq, string_split(point_geo, ',') AS parts FROM activity_feed
), ok AS (
  SELECT src_seq, parts,
         coalesce(len(parts) = 2 AND regexp_matches(parts[1], '{_NUM}') AND regexp_matches(parts[2], '{_NUM}'),
                  false) AS good
  FROM p
)
SELECT src_seq,
       CASE WHEN good THEN CAST({_trim('parts[1]')} AS DOUBLE) END AS point_lat,
       CASE WHEN good THEN CAST({_trim('parts[2]')} AS DOUBLE) END AS point_lon
FROM ok
"""

# Missing or zero activity coordinates filled from the point text.
BACKFILL_COORDINATES = f"""
WITH pts AS ({PARSE_POINTS}), j AS (
  SELECT a.src_seq, a.GmapLatitude AS lat, a.GmapLongitude AS lon, p.point_lat, p.point_lon,
         coalesce((a.GmapLatitude IS NULL OR a.GmapLongitude IS NULL OR a.GmapLatitude = 0 OR a.GmapLongitude = 0
                   OR isnan(a.GmapLatitude) OR isnan(a.GmapLongitude))
                  AND p.point_lat IS NOT NULL, false) AS do_fill
  FROM activity_feed a JOIN pts p USING (src_seq)
)
SELECT src_seq,
       CASE WHEN do_fill THEN point_lat WHEN isnan(lat) THEN NULL ELSE lat END AS latitude,
       CASE WHEN do_fill THEN point_lon WHEN isnan(lon) THEN NULL ELSE lon END AS longitude,
       do_fill AS backfilled
FROM j
"""

# Commune list fields trimmed of Unicode whitespace.
TRIM_NAMES = f"""
SELECT line_no, {_trim('code_officiel_departement')} AS code_department,
       {_trim('nom_officiel_departement')} AS nom_department,
       {_trim('code_officiel_commune')} AS code_commune, {_trim('nom_officiel_commune')} AS nom_commune
FROM commune_list
"""

# Activity rows whose name or description looks like a person's name.
PERSON_NAME_FLAGS = f"""
SELECT src_seq, {_match('SyndicObjectName')} AS name_match, {_match('DetailIDENTDESCRIPTIONCOMMERCIALE')} AS desc_match,
       {_match('SyndicObjectName')} OR {_match('DetailIDENTDESCRIPTIONCOMMERCIALE')} AS flagged
FROM activity_feed
"""

# Site descriptions redacted when missing or mentioning a person.
REDACT_DESCRIPTIONS = f"""
SELECT site_id,
       CASE WHEN {_blank('description')} THEN '{presets.DESCRIPTION_MISSING}'
            WHEN {_match('description')} THEN '{presets.DESCRIPTION_ON_REQUEST}'
            ELSE description END AS description_out
FROM tourist_sites
"""

# Site names that look like a person replaced by a numbered label.
MASK_SITE_NAMES = f"""
SELECT site_id,
       CASE WHEN {_match('nom_site')} AND coalesce(est_activite, false)
                 THEN '{presets.ACTIVITY_MASK_LABEL} #' || CAST(site_id AS VARCHAR)
            WHEN {_match('nom_site')} THEN '{presets.POI_MASK_LABEL} #' || CAST(site_id AS VARCHAR)
            ELSE nom_site END AS nom_out,
       {_match('nom_site')} AS masked
FROM tourist_sites
"""

# Usernames that may identify a person.
IDENTIFIABLE_USERNAMES = """
SELECT user_id, NOT coalesce(regexp_full_match(username, '[a-z0-9_]{4,20}'), false) AS identifiable FROM app_users
"""

# Activity-or-place recomputed from site names.
RECLASSIFY_CATALOGUE_SITES = f"""
WITH n AS (SELECT site_id, est_activite, est_lieu, {_normalize('nom_site')} AS nom_clean FROM tourist_sites),
c AS (SELECT *, regexp_matches(nom_clean, '(?i){_keywords()}') AS act FROM n)
SELECT site_id, nom_clean, act AS est_activite_calc, NOT act AS est_lieu_calc,
       (act = coalesce(est_activite, false)) AND ((NOT act) = coalesce(est_lieu, false)) AS agrees
FROM c
"""

# First POI document per (name, categories, coordinates).
POI_REPEAT_REMOVAL = """
SELECT _id, nom_site, type_site, description,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       code_postal_et_nom_commune, updated_at, src_seq
FROM poi_docs
QUALIFY row_number() OVER (PARTITION BY nom_site, type_site,
                                        CASE WHEN isnan(latitude) THEN NULL ELSE latitude END,
                                        CASE WHEN isnan(longitude) THEN NULL ELSE longitude END
                           ORDER BY src_seq) = 1
"""

# Nameless POIs filled from the first named document of their group.
FILL_NAMES_FROM_GROUP = f"""
WITH d AS (
  SELECT src_seq, nom_site, type_site,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
         {_blank('nom_site')} AS blank
  FROM poi_docs
), donors AS (
  SELECT type_site, lat, lon, arg_min(nom_site, src_seq) AS donor FROM d WHERE NOT blank GROUP BY ALL
)
SELECT d.src_seq,
       CASE WHEN d.blank AND x.donor IS NOT NULL THEN x.donor ELSE d.nom_site END AS nom_site,
       d.blank AND x.donor IS NOT NULL AS filled
FROM d LEFT JOIN donors x
  ON d.type_site IS NOT DISTINCT FROM x.type_site AND d.lat IS NOT DISTINCT FROM x.lat
 AND d.lon IS NOT DISTINCT FROM x.lon
"""

# Dense site ids above the catalogue maximum, in source order.
ASSIGN_SITE_IDS = """
SELECT src_seq, (SELECT coalesce(max(site_id), 0) FROM tourist_sites) + row_number() OVER (ORDER BY src_seq) AS site_id
FROM poi_docs
"""

# Commune ids for activity commune names; homonyms resolve to the highest id.
RESOLVE_COMMUNE_IDS = f"""
WITH a AS (SELECT src_seq, {_trim('DetailIDENTADRESSECOMMUNE')} AS nom_commune FROM activity_feed),
ids AS (SELECT nom_commune, max(commune_id) AS commune_id FROM communes GROUP BY nom_commune)
SELECT a.src_seq, a.nom_commune, CASE WHEN length(a.nom_commune) > 0 THEN ids.commune_id END AS commune_id
FROM a LEFT JOIN ids ON ids.nom_commune = a.nom_commune
"""

# Row count of each catalogue table.
TABLE_COUNTS = """
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'communes', count(*) FROM communes
UNION ALL SELECT 'tourist_sites', count(*) FROM tourist_sites
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'itineraries', count(*) FROM itineraries
UNION ALL SELECT 'itinerary_stops', count(*) FROM itinerary_stops
"""

# Commune names of the feeds that match no catalogue commune.
UNRESOLVED_COMMUNES = f"""
WITH names AS (
  SELECT 'poi_docs' AS source,
         {_trim("CASE WHEN strpos(code_postal_et_nom_commune, '#') > 0 THEN substr(code_postal_et_nom_commune, strpos(code_postal_et_nom_commune, '#') + 1) END")} AS nom_commune
  FROM poi_docs
  UNION ALL
  SELECT 'activity_feed', {_trim('DetailIDENTADRESSECOMMUNE')} FROM activity_feed
)
SELECT source, nom_commune, count(*) AS n_rows FROM names
WHERE nom_commune IS NOT NULL AND length(nom_commune) > 0
  AND nom_commune NOT IN (SELECT nom_commune FROM communes WHERE nom_commune IS NOT NULL)
GROUP BY source, nom_commune
"""

# First and last five POI documents in source order.
PREVIEW_ROWS = """
SELECT * FROM (
  SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY src_seq) AS INTEGER) AS pos, * FROM poi_docs
) WHERE pos <= 5
UNION ALL
SELECT * FROM (
  SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY src_seq DESC) AS INTEGER) AS pos, * FROM poi_docs
) WHERE pos <= 5
"""

_POI_KEY = "nom_site, type_site, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END"

# Members of repeated POI key groups with group size and rank.
DUPLICATE_ROWS = f"""
SELECT * FROM (
  SELECT _id, src_seq, nom_site, type_site, latitude, longitude,
         count(*) OVER (PARTITION BY {_POI_KEY}) AS group_size,
         CAST(row_number() OVER (PARTITION BY {_POI_KEY} ORDER BY src_seq) AS INTEGER) AS group_rank
  FROM poi_docs
) WHERE group_size > 1
"""

# Rows beyond the first per deduplication key of each raw source.
DUPLICATE_COUNT = f"""
SELECT 'poi_docs' AS table_name, 'poi_key' AS key_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_POI_KEY} FROM poi_docs)) AS duplicates FROM poi_docs
UNION ALL
SELECT 'activity_feed', 'used_columns', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Updated, SyndicObjectName,
            CASE WHEN isnan(GmapLatitude) THEN NULL ELSE GmapLatitude END,
            CASE WHEN isnan(GmapLongitude) THEN NULL ELSE GmapLongitude END, DetailIDENTADRESSEINSEE,
            DetailIDENTADRESSECOMMUNE, DetailIDENTCATEGORIEACTSPORT, DetailIDENTCATEGORIEACTCULT,
            DetailIDENTDESCRIPTIONCOMMERCIALE, point_geo FROM activity_feed)) FROM activity_feed
UNION ALL
SELECT 'commune_list', 'all_columns', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT code_officiel_departement, nom_officiel_departement,
            code_officiel_commune, nom_officiel_commune FROM commune_list)) FROM commune_list
UNION ALL
SELECT 'commune_list', 'code_officiel_commune', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT code_officiel_commune FROM commune_list))
FROM commune_list
"""

# Official commune reference: trimmed lines with both codes, first line per commune code, and
# departments numbered by the first line of each department code.
NORMALIZE_COMMUNE_LIST = f"""
WITH t AS (
    SELECT line_no, {_trim('code_officiel_departement')} AS code_department,
           {_trim('nom_officiel_departement')} AS nom_department,
           {_trim('code_officiel_commune')} AS code_commune, {_trim('nom_officiel_commune')} AS nom_commune
    FROM commune_list
), k AS (
    SELECT * FROM t WHERE NOT {_blank('code_department')} AND NOT {_blank('code_commune')}
), dep_first AS (
    SELECT code_department, nom_department, line_no FROM k
    QUALIFY row_number() OVER (PARTITION BY code_department ORDER BY line_no) = 1
), deps AS (
    SELECT code_department, nom_department, row_number() OVER (ORDER BY line_no) AS department_id FROM dep_first
), com AS (
    SELECT code_commune, nom_commune, code_department FROM k
    QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY line_no) = 1
)
SELECT c.code_commune, c.nom_commune, c.code_department, d.nom_department, d.department_id::BIGINT AS department_id
FROM com c JOIN deps d USING (code_department)
"""

# Commune extract used to enrich sites: the reference with 'Inconnu' for missing names.
CLEAN_COMMUNES = f"""
SELECT code_commune AS code_insee, coalesce(nom_commune, '{presets.UNKNOWN_NAME}') AS nom_commune,
       coalesce(nom_department, '{presets.UNKNOWN_NAME}') AS nom_department
FROM ({NORMALIZE_COMMUNE_LIST})
"""

# Category labels of each POI: the text after the last '#' of each '|'-separated URI, and the
# same labels with empty tokens and later repeats removed.
CATEGORY_LABELS = f"""
WITH l AS (
    SELECT src_seq,
           CASE WHEN {_blank('type_site')} THEN '{presets.UNKNOWN_CATEGORY}'
                ELSE array_to_string(list_transform(string_split(type_site, '|'),
                                     lambda p: {_trim("regexp_extract(p, '[^#]*$')")}), '; ')
           END AS labels
    FROM poi_docs
), tok AS (
    SELECT src_seq, labels,
           list_filter(list_transform(string_split(labels, ';'), lambda t: {_trim('t')}),
                       lambda t: length(t) > 0) AS tokens
    FROM l
)
SELECT src_seq, labels,
       array_to_string(list_filter(tokens, lambda t, i: list_position(tokens, t) = i), '; ') AS labels_dedup
FROM tok
"""

# Update times of POIs and activities read as instants: ISO with offset or Z, UTC date-times,
# UTC dates and day-first UTC date-times; anything else falls back to the run day.
_PARSED = """coalesce(
    CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)')
         THEN try_strptime(replace(raw, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) END,
    CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(raw || '+00:00', '%Y-%m-%d %H:%M:%S%z') END,
    CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(raw || '+00:00', '%Y-%m-%d%z') END,
    CASE WHEN regexp_full_match(raw, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(raw || '+00:00', '%d/%m/%Y %H:%M%z') END
)"""

PARSE_UPDATE_TIMES = f"""
WITH raw AS (
    SELECT 'poi_docs' AS source, src_seq AS seq, updated_at AS raw FROM poi_docs
    UNION ALL
    SELECT 'activity_feed' AS source, src_seq AS seq, "Updated" AS raw FROM activity_feed
)
SELECT source, seq, raw, coalesce({_PARSED}, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS parsed,
       {_PARSED} IS NULL AS fallback
FROM raw
"""

# Incoming usernames with identifiable ones replaced by 'user_<id>', and whether the result
# equals another row's username.
SANITIZE_USERNAMES = """
WITH t AS (
    SELECT user_id, username AS username_in,
           CASE WHEN NOT coalesce(regexp_full_match(username, '[a-z0-9_]{4,20}'), false)
                THEN 'user_' || CAST(user_id AS VARCHAR) ELSE username END AS username_out
    FROM app_users
)
SELECT user_id, username_in, username_out,
       EXISTS (SELECT 1 FROM app_users o WHERE o.username = t.username_out AND o.user_id <> t.user_id) AS collides
FROM t
"""

# Columns and Spark type names of the raw feeds, in table order.
RAW_FEED_COLUMNS = {
    "poi_docs": (("_id", "string"), ("nom_site", "string"), ("type_site", "string"), ("description", "string"),
                 ("latitude", "double"), ("longitude", "double"), ("code_postal_et_nom_commune", "string"),
                 ("updated_at", "string"), ("src_seq", "bigint")),
    "activity_feed": (("src_seq", "bigint"), ("SyndicObjectID", "string"), ("Updated", "string"),
                      ("SyndicObjectName", "string"), ("GmapLatitude", "double"), ("GmapLongitude", "double"),
                      ("DetailIDENTADRESSEINSEE", "string"), ("DetailIDENTADRESSECOMMUNE", "string"),
                      ("DetailIDENTCATEGORIEACTSPORT", "string"), ("DetailIDENTCATEGORIEACTCULT", "string"),
                      ("DetailIDENTDESCRIPTIONCOMMERCIALE", "string"), ("point_geo", "string"),
                      ("DetailIDENTTELEPHONE", "string")),
    "poi_feed": (("Nom_du_POI", "string"), ("Categories_de_POI", "string"), ("Description", "string"),
                 ("Latitude", "string"), ("Longitude", "string"), ("Code_postal_et_commune", "string"),
                 ("Date_de_mise_a_jour", "string"), ("src_seq", "bigint")),
}


def _null_rows(table: str) -> str:
    cols = [c for c, _ in RAW_FEED_COLUMNS[table]]
    per_col = [
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "{c}" IS NULL) * 100.0::DOUBLE / count(*) END AS null_pct
FROM {table}"""
        for c in cols
    ]
    nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
    total = f"""SELECT '{table}' AS table_name, '*' AS column_name, {nulls} AS null_count, count(*) AS total,
       NULL::DOUBLE AS null_pct
FROM {table}"""
    return "\nUNION ALL\n".join(per_col + [total])


# Null count and percentage per column of each raw feed, plus one total row per feed.
NULL_PROFILE = "\nUNION ALL\n".join(_null_rows(t) for t in ("poi_docs", "activity_feed", "poi_feed"))


def _as_text(c: str, dtype: str) -> str:
    if dtype == "double":
        return f'CAST(CASE WHEN "{c}" = 0 THEN 0.0::DOUBLE ELSE "{c}" END AS VARCHAR)'
    return f'CAST("{c}" AS VARCHAR)'


# Distinct non-null values per activity feed column, listed in code-point order when at most ten.
DISTINCT_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {_as_text(c, t)})::BIGINT AS distinct_count,
       CASE WHEN count(DISTINCT {_as_text(c, t)}) <= 10
            THEN coalesce(list_sort(list_distinct(list({_as_text(c, t)}) FILTER (WHERE "{c}" IS NOT NULL))),
                          []::VARCHAR[]) END AS sample_values
FROM activity_feed"""
    for c, t in RAW_FEED_COLUMNS["activity_feed"]
)

# Per-column summary of the POI documents: non-null and distinct counts and the most frequent
# value (ties to the smallest value).
DESCRIBE_TABLE = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
    WITH f AS (SELECT "{c}" AS v, count(*) AS n FROM poi_docs WHERE "{c}" IS NOT NULL GROUP BY 1)
    SELECT '{c}' AS column_name, '{t}' AS data_type, coalesce(sum(n), 0)::BIGINT AS non_null,
           count(*)::BIGINT AS distinct_values,
           (SELECT CAST(v AS VARCHAR) FROM f ORDER BY n DESC, v ASC LIMIT 1) AS top,
           max(n)::BIGINT AS freq
    FROM f)"""
    for c, t in RAW_FEED_COLUMNS["poi_docs"]
)

# Live, not yet anonymised users with identifiable names get 'user_<id>', unless another user
# already has that name.
PSEUDONYMIZE_USERS = f"""
WITH c AS (
    SELECT *, CASE WHEN deleted_at IS NULL AND NOT coalesce(anonymized, false)
                        AND NOT coalesce(regexp_full_match(username, '[a-z0-9_]{{4,20}}'), false)
                   THEN 'user_' || CAST(user_id AS VARCHAR) END AS pseudo
    FROM app_users
), a AS (
    SELECT *, pseudo IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM app_users o WHERE o.username = c.pseudo AND o.user_id <> c.user_id)
              AS apply
    FROM c
)
SELECT user_id, CASE WHEN apply THEN pseudo ELSE username END AS username, password_hash, role_id, deleted_at,
       CASE WHEN apply THEN true ELSE anonymized END AS anonymized, created_at,
       CASE WHEN apply THEN TIMESTAMPTZ '{presets.AS_OF.isoformat()}' ELSE updated_at END AS updated_at
FROM a
"""

# Retention purge report: itineraries, then sites, then users deleted before the cutoff; stops
# of purged itineraries or sites; creators of remaining itineraries held; providers cleared.
PURGE_EXPIRED = f"""
WITH k AS (SELECT TIMESTAMPTZ '{presets.AS_OF.isoformat()}' - INTERVAL {presets.RETENTION_DAYS} DAY AS cutoff),
it_gone AS (SELECT parcours_id FROM itineraries, k WHERE deleted_at < cutoff),
site_gone AS (SELECT site_id FROM tourist_sites, k WHERE deleted_at < cutoff),
stop_gone AS (
    SELECT parcours_site_id FROM itinerary_stops s
    WHERE EXISTS (SELECT 1 FROM it_gone g WHERE g.parcours_id = s.parcours_id)
       OR EXISTS (SELECT 1 FROM site_gone g WHERE g.site_id = s.site_id)
),
it_left AS (SELECT * FROM itineraries i WHERE NOT EXISTS (SELECT 1 FROM it_gone g WHERE g.parcours_id = i.parcours_id)),
user_exp AS (SELECT user_id FROM app_users, k WHERE deleted_at < cutoff),
user_held AS (SELECT user_id FROM user_exp u WHERE EXISTS (SELECT 1 FROM it_left i WHERE i.createur_id = u.user_id)),
user_gone AS (SELECT user_id FROM user_exp u WHERE NOT EXISTS (SELECT 1 FROM it_left i WHERE i.createur_id = u.user_id)),
cleared AS (
    SELECT site_id FROM tourist_sites s
    WHERE NOT EXISTS (SELECT 1 FROM site_gone g WHERE g.site_id = s.site_id)
      AND EXISTS (SELECT 1 FROM user_gone g WHERE g.user_id = s.prestataire_id)
)
SELECT 'itinerary' AS entity, parcours_id AS id, 'purged' AS action FROM it_gone
UNION ALL SELECT 'site', site_id, 'purged' FROM site_gone
UNION ALL SELECT 'user', user_id, 'purged' FROM user_gone
UNION ALL SELECT 'user', user_id, 'held' FROM user_held
UNION ALL SELECT 'stop', parcours_site_id, 'purged' FROM stop_gone
UNION ALL SELECT 'site_provider', site_id, 'cleared' FROM cleared
"""

# Rows touched by each action of a privacy run: pseudonyms first, then the purge.
PRIVACY_MAINTENANCE = f"""
WITH actions(entity, action) AS (
    VALUES ('user', 'pseudonymised'), ('user', 'collision'), ('itinerary', 'purged'), ('site', 'purged'),
           ('user', 'purged'), ('stop', 'purged'), ('user', 'held'), ('site_provider', 'cleared')
), touched AS (
    SELECT entity, action FROM ({PURGE_EXPIRED})
    UNION ALL
    SELECT 'user', CASE WHEN EXISTS (SELECT 1 FROM app_users o WHERE o.user_id <> u.user_id
                                     AND o.username = 'user_' || CAST(u.user_id AS VARCHAR))
                        THEN 'collision' ELSE 'pseudonymised' END
    FROM app_users u
    WHERE deleted_at IS NULL AND NOT coalesce(anonymized, false)
      AND NOT coalesce(regexp_full_match(username, '[a-z0-9_]{{4,20}}'), false)
)
SELECT a.entity, a.action, count(t.entity) AS n
FROM actions a LEFT JOIN touched t ON t.entity = a.entity AND t.action = a.action
GROUP BY a.entity, a.action
"""

# One row per item listed in successful heritage-label responses whose body is a JSON object:
# the 'records' list if present, else 'results'; each item's 'fields' object when present.
FLATTEN_LABEL_ENVELOPES = """
WITH ok AS (
    SELECT fetch_id, body::JSON AS j FROM fetch_archive
    WHERE source = 'labels_api' AND http_status = 200 AND coalesce(json_valid(body), false)
      AND json_type(body::JSON) = 'OBJECT'
), lists AS (
    SELECT fetch_id,
           CASE WHEN list_contains(json_keys(j), 'records') THEN json_extract(j, '$.records')
                WHEN list_contains(json_keys(j), 'results') THEN json_extract(j, '$.results') END AS l
    FROM ok
), arrays AS (
    SELECT fetch_id, CASE WHEN json_type(l) = 'ARRAY' THEN json_extract(l, '$[*]') ELSE []::JSON[] END AS arr
    FROM lists
), items AS (
    SELECT fetch_id, unnest(arr) AS item, unnest(generate_series(0, len(arr) - 1)) AS item_pos FROM arrays
), objs AS (
    SELECT fetch_id, item_pos,
           CASE WHEN json_type(item) = 'OBJECT' AND list_contains(json_keys(item), 'fields')
                THEN json_extract(item, '$.fields') ELSE item END AS o
    FROM items
)
SELECT fetch_id, item_pos::INTEGER AS item_pos,
       coalesce(CASE WHEN json_type(o) = 'OBJECT' THEN json_extract_string(o, '$.code_insee') END, '') AS code_insee,
       coalesce(CASE WHEN json_type(o) = 'OBJECT' THEN json_extract_string(o, '$.nom') END, '') AS nom_commune
FROM objs
"""

# Heritage labels: trimmed, blank names 'Inconnu', blank codes dropped, first row per code.
CLEAN_LABELS = f"""
WITH t AS (
    SELECT fetch_id, item_pos, {_trim('code_insee')} AS code_insee,
           CASE WHEN {_blank('nom_commune')} THEN '{presets.UNKNOWN_NAME}' ELSE {_trim('nom_commune')} END AS nom_commune
    FROM ({FLATTEN_LABEL_ENVELOPES})
    WHERE NOT {_blank('code_insee')}
)
SELECT code_insee, nom_commune, true AS label_cite_caractere FROM t
QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY fetch_id, item_pos) = 1
"""

# Catalogue communes with the heritage label as found in the saved responses and as stored.
ATTACH_HERITAGE_FLAG = f"""
SELECT c.commune_id, c.code_insee,
       coalesce(EXISTS (SELECT 1 FROM ({CLEAN_LABELS}) l WHERE l.code_insee = c.code_insee), false) AS label_web,
       coalesce(c.label_cite_caractere, false) AS label_stored
FROM communes c
"""

# Every POI document with the fixed document fields; NaN coordinates read as null.
READ_POI_DOCUMENTS = """
SELECT _id, nom_site, type_site, description,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       code_postal_et_nom_commune, updated_at, src_seq
FROM poi_docs
"""

# A CSV stage written and read back holds exactly the POI documents.
STAGE_CSV_ROUNDTRIP = """
SELECT _id, nom_site, type_site, description, latitude, longitude, code_postal_et_nom_commune, updated_at, src_seq
FROM poi_docs
"""

# Accepted itinerary requests (one per request id) numbered above the current maximum in
# (received_at, request_id) order, with their (site_id, ordre_visite) pairs in list order.
CREATE_ITINERARIES = f"""
WITH req AS (
    SELECT * FROM itinerary_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
), st AS (
    SELECT request_id, unnest(sites) AS s FROM req
), known AS (
    SELECT st.request_id, st.s.site_id AS site_id, t.site_id IS NOT NULL AS is_known
    FROM st LEFT JOIN (SELECT DISTINCT site_id FROM tourist_sites) t ON t.site_id = st.s.site_id
), flags AS (
    SELECT request_id, bool_or(site_id IS NULL) AS null_site,
           bool_or(site_id IS NOT NULL AND NOT is_known) AS unknown_site,
           count(site_id) > count(DISTINCT site_id) AS repeated_site
    FROM known GROUP BY request_id
), ok AS (
    SELECT r.* FROM req r LEFT JOIN flags f USING (request_id)
    WHERE NOT {_blank('r.nom_parcours')} AND r.createur_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = r.createur_id)
      AND NOT coalesce(f.null_site, false) AND NOT coalesce(f.unknown_site, false)
      AND NOT coalesce(f.repeated_site, false)
)
SELECT request_id,
       (SELECT coalesce(max(parcours_id), 0) FROM itineraries)
           + row_number() OVER (ORDER BY received_at, request_id) AS parcours_id,
       nom_parcours, createur_id,
       TIMESTAMPTZ '{presets.AS_OF.isoformat()}' AS created_at, TIMESTAMPTZ '{presets.AS_OF.isoformat()}' AS updated_at,
       coalesce(list_transform(sites, lambda s: struct_pack(site_id := s.site_id, ordre_visite := s.ordre_visite)),
                []) AS sites
FROM ok
"""

# Catalogue rules: filled columns, primary keys, unique column sets and references.
_NOT_NULL = {
    "departments": ("department_id", "nom_department"),
    "communes": ("commune_id", "department_id", "nom_commune"),
    "tourist_sites": ("commune_id", "nom_site", "site_id"),
    "app_users": ("password_hash", "role_id", "user_id", "username"),
    "itineraries": ("createur_id", "nom_parcours", "parcours_id"),
    "itinerary_stops": ("parcours_id", "parcours_site_id", "site_id"),
}
_PRIMARY = {"departments": "department_id", "communes": "commune_id", "tourist_sites": "site_id",
            "app_users": "user_id", "itineraries": "parcours_id", "itinerary_stops": "parcours_site_id"}
_UNIQUE = (("departments", ("nom_department",)), ("communes", ("code_insee",)), ("app_users", ("username",)),
           ("itinerary_stops", ("parcours_id", "site_id")))
_REFERENCES = (("communes", "department_id", "SELECT department_id AS k FROM departments"),
               ("tourist_sites", "commune_id", "SELECT commune_id AS k FROM communes"),
               ("tourist_sites", "prestataire_id", "SELECT user_id AS k FROM app_users"),
               ("app_users", "role_id", "SELECT unnest([1, 2, 3]) AS k"),
               ("itineraries", "createur_id", "SELECT user_id AS k FROM app_users"),
               ("itinerary_stops", "parcours_id", "SELECT parcours_id AS k FROM itineraries"),
               ("itinerary_stops", "site_id", "SELECT site_id AS k FROM tourist_sites"))


def _violation_queries():
    parts = []
    for t, cols in _NOT_NULL.items():
        pk = _PRIMARY[t]
        for c in cols:
            parts.append(f"""SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name,
       CAST({pk} AS VARCHAR) AS value, count(*)::BIGINT AS n
FROM {t} WHERE {c} IS NULL GROUP BY {pk}""")
    for t, pk in _PRIMARY.items():
        parts.append(f"""SELECT '{t}', 'primary_key', '{pk}', CAST({pk} AS VARCHAR), count(*)::BIGINT
FROM {t} WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1""")
    for t, cols in _UNIQUE:
        value = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"""SELECT '{t}', 'unique', '{','.join(cols)}', {value}, count(*)::BIGINT
FROM {t} WHERE {nonnull} GROUP BY {', '.join(cols)} HAVING count(*) > 1""")
    for t, c, parent in _REFERENCES:
        parts.append(f"""SELECT '{t}', 'reference', '{c}', CAST({c} AS VARCHAR), count(*)::BIGINT
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT k FROM ({parent}) WHERE k IS NOT NULL) GROUP BY {c}""")
    return "\nUNION ALL\n".join(parts)


# Every violation of the catalogue's not-null, primary-key, unique and reference rules.
CHECK_CATALOGUE_CONSTRAINTS = _violation_queries()


def _redacted(x: str) -> str:
    return (f"CASE WHEN {_blank(x)} THEN '{presets.DESCRIPTION_MISSING}' "
            f"WHEN {_match(x)} THEN '{presets.DESCRIPTION_ON_REQUEST}' ELSE {x} END")


# Cleaned activity rows: commune defaulted, coordinates backfilled from the point text, rows
# without coordinates and repeats of an earlier line (ten used columns) dropped, person names
# masked, descriptions redacted, update times parsed.
_ACTIVITY_STEPS = f"""
pts AS ({PARSE_POINTS}), a AS (
    SELECT f.src_seq, f."Updated" AS raw, f."SyndicObjectName" AS nom_site,
           CASE WHEN isnan(f."GmapLatitude") THEN NULL ELSE f."GmapLatitude" END AS lat0,
           CASE WHEN isnan(f."GmapLongitude") THEN NULL ELSE f."GmapLongitude" END AS lon0,
           f."DetailIDENTADRESSEINSEE" AS code_insee,
           coalesce(f."DetailIDENTADRESSECOMMUNE", '{presets.UNKNOWN_NAME}') AS nom_commune,
           f."DetailIDENTCATEGORIEACTSPORT" AS act_sport, f."DetailIDENTCATEGORIEACTCULT" AS act_cult,
           f."DetailIDENTDESCRIPTIONCOMMERCIALE" AS description, f.point_geo, p.point_lat, p.point_lon
    FROM activity_feed f JOIN pts p USING (src_seq)
), b AS (
    SELECT *, coalesce((lat0 IS NULL OR lon0 IS NULL OR lat0 = 0 OR lon0 = 0) AND point_lat IS NOT NULL, false)
              AS fill
    FROM a
), c AS (
    SELECT src_seq, raw, nom_site, CASE WHEN fill THEN point_lat ELSE lat0 END AS latitude,
           CASE WHEN fill THEN point_lon ELSE lon0 END AS longitude, code_insee, nom_commune, act_sport, act_cult,
           description, point_geo
    FROM b
), located AS (
    SELECT * FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), kept AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (PARTITION BY raw, nom_site, latitude, longitude, code_insee, nom_commune,
                                            act_sport, act_cult, description, point_geo ORDER BY src_seq) = 1
)"""

CLEAN_ACTIVITIES = f"""
WITH {_ACTIVITY_STEPS}
SELECT src_seq,
       CASE WHEN {_match('nom_site')} THEN '{presets.ACTIVITY_MASK_LABEL} #' || CAST(src_seq + 1 AS VARCHAR)
            ELSE nom_site END AS nom_site,
       {_redacted('description')} AS description,
       latitude, longitude, code_insee, nom_commune,
       coalesce({_PARSED}, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS updated_at,
       coalesce({_PARSED}, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_at,
       true AS est_activite,
       {_match('nom_site')} OR {_match('description')} AS anonymized
FROM kept
"""

# Cleaned POI documents: commune field split with defaults, categories labelled, coordinates
# defaulted to 0, first document per (name, categories, coordinates), blank names filled from
# the group's first named document, still-blank rows dropped, person names masked,
# descriptions redacted, activity versus place from the masked name's keywords.
_POI_STEPS = f"""
cats AS ({CATEGORY_LABELS}), split AS ({SPLIT_CODE_COMMUNE}), d AS (
    SELECT p.src_seq, p.nom_site, p.description,
           coalesce(CASE WHEN isnan(p.latitude) THEN NULL ELSE p.latitude END, 0.0) AS latitude,
           coalesce(CASE WHEN isnan(p.longitude) THEN NULL ELSE p.longitude END, 0.0) AS longitude,
           coalesce(s.code, '{presets.UNKNOWN_CODE}') AS code_insee,
           coalesce(s.commune, '{presets.UNKNOWN_NAME}') AS nom_commune,
           c.labels AS cats, p.updated_at AS raw
    FROM poi_docs p JOIN cats c USING (src_seq) JOIN split s USING (src_seq)
), first AS (
    SELECT * FROM d
    QUALIFY row_number() OVER (PARTITION BY nom_site, cats, latitude, longitude ORDER BY src_seq) = 1
), donors AS (
    SELECT cats, latitude, longitude, arg_min(nom_site, src_seq) AS donor
    FROM first WHERE NOT {_blank('nom_site')} GROUP BY ALL
), filled AS (
    SELECT f.src_seq, CASE WHEN {_blank('f.nom_site')} THEN x.donor ELSE f.nom_site END AS nom_site,
           {_blank('f.nom_site')} AND x.donor IS NOT NULL AS was_filled,
           f.description, f.latitude, f.longitude, f.code_insee, f.nom_commune, f.raw
    FROM first f LEFT JOIN donors x
      ON f.cats IS NOT DISTINCT FROM x.cats AND f.latitude = x.latitude AND f.longitude = x.longitude
), named AS (
    SELECT *, {_match('nom_site')} AS hit FROM filled WHERE NOT {_blank('nom_site')}
), masked AS (
    SELECT *, CASE WHEN hit THEN '{presets.POI_MASK_LABEL} #' || CAST(src_seq AS VARCHAR) ELSE nom_site END AS final
    FROM named
)"""

CLEAN_POIS = f"""
WITH {_POI_STEPS}
SELECT src_seq, final AS nom_site, {_redacted('description')} AS description, latitude, longitude,
       code_insee, nom_commune,
       coalesce({_PARSED}, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS updated_at,
       coalesce({_PARSED}, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_at,
       hit OR {_match('description')} AS anonymized,
       regexp_matches({_normalize('final')}, '(?i){_keywords()}') AS est_activite,
       NOT regexp_matches({_normalize('final')}, '(?i){_keywords()}') AS est_lieu
FROM masked
"""

# Character entities decoded in list items: the no-break space, the apostrophe and the five
# markup escapes ('&amp;' last, so that an escaped entity is decoded only once).
_ENTITIES = (("&nbsp;", "\u00a0"), ("&#39;", "'"), ("&apos;", "'"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"),
             ("&amp;", "&"))


def _decode(x: str) -> str:
    for entity, char in _ENTITIES:
        x = f"replace({x}, '{entity}', '{char.replace(chr(39), chr(39) * 2)}')"
    return x


# Ordered 'name : Breton name' pairs from the list items of saved translation pages: scripts,
# styles and comments removed, an item runs to its closing tag, the next item or the list end,
# inner tags removed, entities decoded, split at the first ':' and trimmed.
EXTRACT_TRANSLATION_PAIRS = f"""
WITH pages AS (
    SELECT fetch_id,
           regexp_replace(body, '(?is)<script\\b.*?</script\\s*>|<style\\b.*?</style\\s*>|<!--.*?-->', '', 'g') AS visible
    FROM fetch_archive WHERE source = 'translation_page' AND http_status = 200
), parts AS (
    SELECT fetch_id, regexp_split_to_array(visible, '(?i)<li\\b[^>]*>') AS arr FROM pages
), items AS (
    SELECT fetch_id, unnest(arr[2:]) AS part, unnest(generate_series(1, len(arr) - 1)) AS n FROM parts
), texts AS (
    SELECT fetch_id, n,
           {_decode("regexp_replace(regexp_replace(part, '(?is)(</li\\s*>|</ul\\s*>|</ol\\s*>).*$', ''), '<[^>]*>', '', 'g')")} AS t
    FROM items
), kept AS (
    SELECT fetch_id, t, row_number() OVER (PARTITION BY fetch_id ORDER BY n) - 1 AS item_pos
    FROM texts WHERE strpos(t, ':') > 0
)
SELECT fetch_id, item_pos::INTEGER AS item_pos, {_trim("substr(t, 1, strpos(t, ':') - 1)")} AS nom,
       {_trim("substr(t, strpos(t, ':') + 1)")} AS nom_breton
FROM kept
"""

# Translation pairs split into commune rows and, for each page's last four items, department
# rows; rows repeating an earlier row's four names are dropped.
CLEAN_TRANSLATIONS = f"""
WITH p AS ({EXTRACT_TRANSLATION_PAIRS}), f AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY item_pos DESC)
              <= {presets.TRANSLATION_DEPARTMENT_ITEMS} AS is_dep
    FROM p
), r AS (
    SELECT fetch_id, item_pos,
           CASE WHEN NOT is_dep THEN {_trim('nom')} END AS nom_commune,
           CASE WHEN NOT is_dep THEN {_trim('nom_breton')} END AS nom_commune_breton,
           CASE WHEN is_dep THEN {_trim('nom')} END AS nom_department,
           CASE WHEN is_dep THEN {_trim('nom_breton')} END AS nom_department_breton
    FROM f
)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY nom_commune, nom_commune_breton, nom_department, nom_department_breton
                           ORDER BY fetch_id, item_pos) = 1
"""

# Catalogue communes with the Breton commune and department names found on the saved pages.
ATTACH_TRANSLATIONS = f"""
WITH t AS ({CLEAN_TRANSLATIONS}), cl AS (
    SELECT nom_commune, nom_commune_breton FROM t WHERE NOT {_blank('nom_commune')}
    QUALIFY row_number() OVER (PARTITION BY nom_commune ORDER BY fetch_id, item_pos) = 1
), dl AS (
    SELECT nom_department, nom_department_breton FROM t WHERE NOT {_blank('nom_department')}
    QUALIFY row_number() OVER (PARTITION BY nom_department ORDER BY fetch_id, item_pos) = 1
)
SELECT c.commune_id, c.nom_commune, d.nom_department, cl.nom_commune_breton AS nom_commune_breton_web,
       dl.nom_department_breton AS nom_department_breton_web
FROM communes c JOIN departments d USING (department_id)
LEFT JOIN cl ON cl.nom_commune = c.nom_commune
LEFT JOIN dl ON dl.nom_department = d.nom_department
"""

# Cleaned POIs and activities (activities with a blank commune dropped) with trimmed text, the
# heritage label and department by code, and Breton names by exact commune and department name
# from the first translation row.
MERGE_SOURCES = f"""
WITH p AS ({CLEAN_POIS}), a AS ({CLEAN_ACTIVITIES}), u AS (
    SELECT 0 AS src_rank, src_seq, nom_site, description, latitude, longitude, updated_at, code_insee, nom_commune,
           created_at, anonymized, est_activite, est_lieu
    FROM p
    UNION ALL
    SELECT 1 AS src_rank, src_seq, nom_site, description, latitude, longitude, updated_at, code_insee, nom_commune,
           created_at, anonymized, est_activite, false AS est_lieu
    FROM a WHERE NOT {_blank('nom_commune')}
), t AS (
    SELECT src_rank, src_seq, {_trim('nom_site')} AS nom_site, {_trim('description')} AS description, latitude,
           longitude, updated_at, {_trim('code_insee')} AS code_insee, {_trim('nom_commune')} AS nom_commune,
           created_at, anonymized, est_activite, est_lieu
    FROM u
), lab AS (SELECT DISTINCT code_insee FROM ({CLEAN_LABELS})),
dep AS (SELECT code_insee, nom_department FROM ({CLEAN_COMMUNES})),
tr AS ({CLEAN_TRANSLATIONS}), cb AS (
    SELECT nom_commune, nom_commune_breton FROM tr WHERE nom_commune IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nom_commune ORDER BY fetch_id, item_pos) = 1
), db AS (
    SELECT nom_department, nom_department_breton FROM tr WHERE nom_department IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nom_department ORDER BY fetch_id, item_pos) = 1
)
SELECT t.src_rank::INTEGER AS src_rank, t.src_seq, t.nom_site, t.description, t.latitude, t.longitude, t.updated_at,
       t.code_insee, t.nom_commune, t.created_at, t.anonymized, t.est_activite, t.est_lieu,
       lab.code_insee IS NOT NULL AS label_cite_caractere, {_trim('dep.nom_department')} AS nom_department,
       {_trim('cb.nom_commune_breton')} AS nom_commune_breton,
       {_trim('db.nom_department_breton')} AS nom_department_breton
FROM t
LEFT JOIN lab ON lab.code_insee = t.code_insee
LEFT JOIN dep ON dep.code_insee = t.code_insee
LEFT JOIN cb ON cb.nom_commune = t.nom_commune
LEFT JOIN db ON db.nom_department = dep.nom_department
"""

# Site table of a load of the merged rows into an empty catalogue: communes of rows with a
# department, one per code from its first row, numbered by first appearance; named rows
# resolved by commune name (highest id among homonyms); content repeats loaded once; sites
# numbered in merge order.
_LOAD_STEPS = f"""
m AS ({MERGE_SOURCES}), com_rows AS (
    SELECT * FROM m WHERE NOT {_blank('nom_department')}
), com AS (
    SELECT src_rank, src_seq, nom_commune FROM com_rows WHERE code_insee IS NULL
    UNION ALL
    SELECT src_rank, src_seq, nom_commune FROM com_rows WHERE code_insee IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY src_rank, src_seq) = 1
), ids AS (
    SELECT nom_commune, row_number() OVER (ORDER BY src_rank, src_seq) AS commune_id FROM com
), by_name AS (
    SELECT nom_commune, max(commune_id) AS commune_id FROM ids GROUP BY nom_commune
), resolved AS (
    SELECT m.*, b.commune_id FROM m JOIN by_name b ON b.nom_commune = m.nom_commune
    WHERE NOT {_blank('m.nom_site')}
)"""

LOAD_WAREHOUSE = f"""
WITH {_LOAD_STEPS}, loaded AS (
    SELECT * FROM resolved
    QUALIFY row_number() OVER (PARTITION BY nom_site, est_activite, est_lieu, description, latitude, longitude,
                                            commune_id, anonymized ORDER BY src_rank, src_seq) = 1
)
SELECT row_number() OVER (ORDER BY src_rank, src_seq)::BIGINT AS site_id, nom_site, est_activite, est_lieu,
       description, latitude, longitude, commune_id::BIGINT AS commune_id, NULL::BIGINT AS prestataire_id,
       NULL::TIMESTAMPTZ AS deleted_at, created_at, updated_at, anonymized
FROM loaded
"""

_OVERRIDES = " UNION ALL ".join(
    f"SELECT '{n}' AS nom_department, '{b}' AS nom_department_breton, 2 AS src_rank, {i} AS src_seq"
    for i, (n, b) in enumerate(presets.DEPARTMENT_OVERRIDES))

# Departments after upserting the merged rows' departments and the fixed override by name: the
# last incoming row wins, existing names keep their id, new names are numbered above the maximum.
UPSERT_DEPARTMENTS = f"""
WITH m AS ({MERGE_SOURCES}), inc AS (
    SELECT nom_department, nom_department_breton, src_rank, src_seq FROM m
    UNION ALL {_OVERRIDES}
), k AS (
    SELECT * FROM inc WHERE NOT {_blank('nom_department')}
), last AS (
    SELECT nom_department, nom_department_breton FROM k
    QUALIFY row_number() OVER (PARTITION BY nom_department ORDER BY src_rank DESC, src_seq DESC) = 1
), first AS (
    SELECT nom_department, src_rank, src_seq FROM k
    QUALIFY row_number() OVER (PARTITION BY nom_department ORDER BY src_rank, src_seq) = 1
)
SELECT d.department_id, d.nom_department,
       CASE WHEN l.nom_department IS NOT NULL THEN l.nom_department_breton ELSE d.nom_department_breton END
           AS nom_department_breton
FROM departments d LEFT JOIN last l ON l.nom_department = d.nom_department
UNION ALL
SELECT (SELECT coalesce(max(department_id), 0) FROM departments)
           + row_number() OVER (ORDER BY f.src_rank, f.src_seq) AS department_id,
       f.nom_department, l.nom_department_breton
FROM first f JOIN last l ON l.nom_department = f.nom_department
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.nom_department = f.nom_department)
"""

# Site table after loading the merged rows into the present catalogue: communes with a new code are
# added, and named rows become sites unless a site or an earlier row has the same content.
REFRESH_CATALOGUE = f"""
WITH m AS ({MERGE_SOURCES}), new_com AS (
    SELECT src_rank, src_seq, nom_commune FROM m
    WHERE NOT {_blank('nom_department')} AND code_insee IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY src_rank, src_seq) = 1
        AND NOT EXISTS (SELECT 1 FROM communes c WHERE c.code_insee = m.code_insee)
), com AS (
    SELECT nom_commune, commune_id FROM communes
    UNION ALL
    SELECT nom_commune, (SELECT coalesce(max(commune_id), 0) FROM communes) + row_number() OVER (ORDER BY src_rank, src_seq) FROM new_com
), resolved AS (
    SELECT m.*, b.commune_id FROM m
    JOIN (SELECT nom_commune, max(commune_id) AS commune_id FROM com GROUP BY nom_commune) b ON b.nom_commune = m.nom_commune
    WHERE NOT {_blank('m.nom_site')}
), loaded AS (
    SELECT r.* FROM resolved r
    WHERE NOT EXISTS (SELECT 1 FROM tourist_sites s WHERE {' AND '.join(
        f's.{c} IS NOT DISTINCT FROM r.{c}' for c in
        ('nom_site', 'est_activite', 'est_lieu', 'description', 'latitude', 'longitude', 'commune_id', 'anonymized'))})
    QUALIFY row_number() OVER (PARTITION BY nom_site, est_activite, est_lieu, description, latitude, longitude,
                                            commune_id, anonymized ORDER BY src_rank, src_seq) = 1
)
SELECT site_id, nom_site, est_activite, est_lieu, description, latitude, longitude, commune_id, prestataire_id,
       deleted_at, created_at, updated_at, anonymized FROM tourist_sites
UNION ALL
SELECT (SELECT coalesce(max(site_id), 0) FROM tourist_sites) + row_number() OVER (ORDER BY src_rank, src_seq), nom_site,
       est_activite, est_lieu, description, latitude, longitude, commune_id, NULL, NULL, created_at, updated_at, anonymized
FROM loaded
"""

# POI documents from the raw POI feed: text kept, coordinates read as decimal numbers, and the
# update date read strictly as a local day in the feed's time zone and written as UTC text.
_LOCAL_DAY = """CASE WHEN regexp_full_match("Date_de_mise_a_jour", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN timezone('%s', try_strptime("Date_de_mise_a_jour", '%%Y-%%m-%%d')) END""" % presets.FEED_TZ

SEED_POI_DOCUMENTS = f"""
SELECT src_seq, "Nom_du_POI" AS nom_site, "Categories_de_POI" AS type_site, "Description" AS description,
       CASE WHEN regexp_matches("Latitude", '{_NUM}') THEN CAST({_trim('"Latitude"')} AS DOUBLE) END AS latitude,
       CASE WHEN regexp_matches("Longitude", '{_NUM}') THEN CAST({_trim('"Longitude"')} AS DOUBLE) END AS longitude,
       "Code_postal_et_commune" AS code_postal_et_nom_commune,
       strftime(timezone('UTC', coalesce({_LOCAL_DAY}, TIMESTAMPTZ '{presets.AS_OF.isoformat()}')),
                '%Y-%m-%dT%H:%M:%S+00:00') AS updated_at
FROM poi_feed
"""


# Counts of what the POI and activity cleaning rules read, dropped, filled, masked and returned.
AUDIT_COUNTS = f"""
WITH {_POI_STEPS}, {_ACTIVITY_STEPS}
SELECT 'clean_pois' AS job, 'input' AS measure, (SELECT count(*) FROM poi_docs) AS n
UNION ALL SELECT 'clean_pois', 'repeats_dropped', (SELECT count(*) FROM d) - (SELECT count(*) FROM first)
UNION ALL SELECT 'clean_pois', 'names_filled', (SELECT count(*) FROM filled WHERE was_filled)
UNION ALL SELECT 'clean_pois', 'nameless_dropped', (SELECT count(*) FROM filled) - (SELECT count(*) FROM named)
UNION ALL SELECT 'clean_pois', 'masked', (SELECT count(*) FROM masked WHERE hit)
UNION ALL SELECT 'clean_pois', 'anonymized', (SELECT count(*) FROM masked WHERE hit OR {_match('description')})
UNION ALL SELECT 'clean_pois', 'output', (SELECT count(*) FROM masked)
UNION ALL SELECT 'clean_activities', 'input', (SELECT count(*) FROM activity_feed)
UNION ALL SELECT 'clean_activities', 'coords_backfilled', (SELECT count(*) FROM b WHERE fill)
UNION ALL SELECT 'clean_activities', 'unlocated_dropped', (SELECT count(*) FROM c) - (SELECT count(*) FROM located)
UNION ALL SELECT 'clean_activities', 'repeats_dropped', (SELECT count(*) FROM located) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'clean_activities', 'masked', (SELECT count(*) FROM kept WHERE {_match('nom_site')})
UNION ALL SELECT 'clean_activities', 'anonymized',
    (SELECT count(*) FROM kept WHERE {_match('nom_site')} OR {_match('description')})
UNION ALL SELECT 'clean_activities', 'output', (SELECT count(*) FROM kept)
"""

# Merged rows a load into an empty catalogue leaves out: blank names, and named rows whose
# commune name matches no loaded commune.
MERGED_REJECTS = f"""
WITH {_LOAD_STEPS}
SELECT src_rank, src_seq, nom_site, nom_commune, 'blank_name' AS reason FROM m WHERE {_blank('nom_site')}
UNION ALL
SELECT src_rank, src_seq, nom_site, nom_commune, 'unresolved_commune' AS reason FROM m
WHERE NOT {_blank('nom_site')} AND NOT EXISTS (SELECT 1 FROM by_name b WHERE b.nom_commune = m.nom_commune)
"""

# Successful label fetches whose body is not a JSON object.
MALFORMED_LABEL_FETCHES = """
SELECT fetch_id, url, fetched_at FROM fetch_archive
WHERE source = 'labels_api' AND http_status = 200
  AND NOT (coalesce(json_valid(body), false) AND json_type(body::JSON) = 'OBJECT')
"""
