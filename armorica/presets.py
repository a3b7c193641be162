"""Constants of the catalogue's data rules: patterns, keywords, labels and defaults.

The catalogue is French/Breton, so its labels, sentinels and keywords are French text.
Every value here is a parameter of some operator; nothing in the library reads the clock,
so the run instant ``AS_OF`` is passed explicitly wherever a timestamp is stamped.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Run instant used by the published jobs when the caller gives none.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Time zone of naive local dates in the raw POI feed.
FEED_TZ = "Europe/Paris"

# Characters that count as whitespace when trimming and matching: the Unicode White_Space set
# plus the four C0 separators U+001C-U+001F, which common string libraries also treat as spaces.
# Spelled out so that patterns need no Unicode mode, which makes matching slower.
WS_CHARS = r"\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WS = f"[{WS_CHARS}]"

# The same characters as plain text, for trimming without a regular expression.
WS_TEXT = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
           + "\u2028\u2029\u202f\u205f\u3000")

# Person-name heuristic used while cleaning sources: two capitalised words, code-point ranges
# (the upper range also covers accented lower-case letters).
PERSON_PATTERN_ETL = rf"[A-ZÀ-Ÿ][a-zà-ÿ]+{WS}+[A-ZÀ-Ÿ][a-zà-ÿ]+"

# Person-name heuristic used when serving public views: ASCII capitalised words only.
PERSON_PATTERN_SERVING = rf"[A-Z][a-z]+{WS}+[A-Z][a-z]+"

# Anonymous handle: 4 to 20 characters from a-z, 0-9 and underscore, the whole text.
ANONYMOUS_USERNAME = r"\A[a-z0-9_]{4,20}\z"

# The 43 activity keywords, matched as case-insensitive substrings of the normalised site name.
ACTIVITY_KEYWORDS = (
    "visite", "surfing", "canoe", "canoë", "kayak", "balade", "voile", "tennis",
    "piscine", "surf", "nautique", "nautic", "cyclotouriste", "cinéma", "cine",
    "climb", "golf", "vélos", "velo", "gym", "pilates", "karting", "randos",
    "concert", "théâtre", "spectacle", "rando", "expo", "exposition", "sortie",
    "rencontres", "marche", "yoga", "relaxation", "soirée jeux", "contée",
    "vente directe", "handball", "stage", "soirée", "initiation pêche",
    "atelier cuisine", "journée immersion",
)

# Accented letters kept by name normalisation, besides a-z.
FRENCH_LETTERS = "àâäéèêëïîôöùûüç"

# Sentinels written for missing values.
UNKNOWN_NAME = "Inconnu"
UNKNOWN_CODE = "00000"
UNKNOWN_CATEGORY = "Autre"
CODE_PLACEHOLDERS = ("00000", "nan")

# Redaction texts for descriptions.
DESCRIPTION_MISSING = "Description non renseignée"
DESCRIPTION_ON_REQUEST = "Description disponible sur demande"

# Labels of masked names while cleaning sources.
POI_MASK_LABEL = "Site touristique"
ACTIVITY_MASK_LABEL = "Activité touristique"

# Labels of masked names in public views, by kind of site.
PUBLIC_PLACE_LABEL = "Lieu"
PUBLIC_ACTIVITY_LABEL = "Activité"
PUBLIC_SITE_LABEL = "Site"

# Text flags read as true, after trimming and lower-casing.
TRUE_TEXTS = ("true", "1", "vrai", "yes")

# Catalogue roles: id and name.
ROLES = ((1, "admin"), (2, "visiteur"), (3, "prestataire"))
VISITOR_ROLE_ID = 2

# Department translation appended last to the incoming departments of a load.
DEPARTMENT_OVERRIDES = (("Côtes-de-Brume", "Aodoù-Brum"),)

# Columns a user update may change.
USER_PATCH_COLUMNS = ("username", "role_id", "password_hash", "anonymized", "deleted_at")

# Retention of soft-deleted rows before a purge, in days.
RETENTION_DAYS = 30

# Number of department items at the end of each translation page.
TRANSLATION_DEPARTMENT_ITEMS = 4
