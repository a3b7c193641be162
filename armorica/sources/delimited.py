"""Delimited text at the edges of the pipeline: feeds in, stage snapshots out and back.

Reads always use a declared schema (never inference).  Writes quote every value so that empty
strings, edge whitespace, separators, quotes and newlines survive a round trip; a null is written
as a NUL character.  Files are plain UTF-8 without a byte-order mark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null token of staged files.  Every value is written quoted, nulls included, so a null needs a
# text of its own; it is the NUL character, which text values do not hold.
_NO_NULL_TOKEN = "\u0000"

CORRUPT = "_corrupt_record"


def write_csv(df: DataFrame, path: str, sep: str = ",", null_text: str = _NO_NULL_TOKEN) -> None:
    """Write with a header, every value quoted, overwriting the folder.

    Nulls are written as ``null_text``: the NUL token for stages that must keep nulls apart from
    empty text, or ``""`` for a feed where an empty field means a missing value.
    """
    (df.write.mode("overwrite")
     .options(header=True, sep=sep, quote='"', escape='"', quoteAll=True, nullValue=null_text, emptyValue='""',
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, encoding="UTF-8", lineSep="\n")
     .csv(path))


def _reader(spark: SparkSession, schema: T.StructType, sep: str):
    return spark.read.schema(schema).options(
        header=True, sep=sep, quote='"', escape='"', multiLine=True, mode="PERMISSIVE",
        nullValue=_NO_NULL_TOKEN, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        encoding="UTF-8", enforceSchema=True)


def read_staged(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read back a stage written by ``write_csv`` with its declared schema; a missing folder fails."""
    return _reader(spark, schema, sep).csv(path)


def _field_count(line, sep: str):
    """Number of fields in a raw CSV record (quoted sections may hold separators).

    Splitting at every quote leaves the text outside quoted sections at the even positions (a
    doubled quote inside a section adds an empty piece, which keeps the parity), so separators
    are counted there only.  No regular expression walks the text, so a field of any length is
    fine.
    """
    outside = F.filter(F.split(line, '"', -1), lambda piece, i: i % 2 == 0)
    return F.size(F.split(F.array_join(outside, ""), re.escape(sep), -1))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, stage_path: str, sep: str = ";",
                   empty_is_null: bool = True):
    """Read a delimited feed; return (rows, rejects).

    Lines with the header's field count or fewer are rows (missing trailing fields are null);
    lines with more fields are rejects, returned with their raw text.  With ``empty_is_null``
    quoted empty fields are null too, as in a feed where empty means missing.  The text is
    parsed once and the parsed lines are saved to ``stage_path`` as Parquet; rows and rejects
    are both read from there.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = _reader(spark, with_corrupt, sep).option("columnNameOfCorruptRecord", CORRUPT)
    if empty_is_null:
        reader = reader.option("nullValue", "")
    raw = reader.csv(path)
    too_long = F.col(CORRUPT).isNotNull() & (_field_count(F.col(CORRUPT), sep) > len(schema.fields))
    raw.withColumn("__reject", too_long).write.mode("overwrite").parquet(stage_path)
    tagged = spark.read.parquet(stage_path)
    rows = tagged.filter(~F.col("__reject")).drop(CORRUPT, "__reject")
    rejects = tagged.filter(F.col("__reject")).select(F.col(CORRUPT).alias("line_text"))
    return rows, rejects


ACTIVITY_FEED_SCHEMA = T.StructType([
    T.StructField("src_seq", T.LongType()),
    T.StructField("SyndicObjectID", T.StringType()),
    T.StructField("Updated", T.StringType()),
    T.StructField("SyndicObjectName", T.StringType()),
    T.StructField("GmapLatitude", T.DoubleType()),
    T.StructField("GmapLongitude", T.DoubleType()),
    T.StructField("DetailIDENTADRESSEINSEE", T.StringType()),
    T.StructField("DetailIDENTADRESSECOMMUNE", T.StringType()),
    T.StructField("DetailIDENTCATEGORIEACTSPORT", T.StringType()),
    T.StructField("DetailIDENTCATEGORIEACTCULT", T.StringType()),
    T.StructField("DetailIDENTDESCRIPTIONCOMMERCIALE", T.StringType()),
    T.StructField("point_geo", T.StringType()),
    T.StructField("DetailIDENTTELEPHONE", T.StringType()),
])


def read_activity_feed(spark: SparkSession, path: str, work_dir: str):
    """Read the ';'-separated activity feed; keep its ten used columns under working names.

    Over-long lines are set aside and written to ``<work_dir>/rejects`` with their text.
    Returns (rows, rejects).
    """
    from armorica.plans.cleaning import activity_columns

    rows, rejects = read_delimited(spark, path, ACTIVITY_FEED_SCHEMA, f"{work_dir}/parsed", sep=";")
    rejects.write.mode("overwrite").parquet(f"{work_dir}/rejects")
    return activity_columns(rows), spark.read.parquet(f"{work_dir}/rejects")
