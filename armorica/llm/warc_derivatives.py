"""Derivatives of archived web responses: metadata and plain-text conversion records.

Each response gives one ``metadata`` record (title, language, source headers and links, as
``application/warc-fields``) and one ``conversion`` record (its text).  Both refer to the response
by its record id and carry its address, date, headers and payload digest, so that a text can be
traced back to its capture.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A head ends at its end tag, which may be left out, or where the body starts; not within a script or comment.
_HEAD = (r"<head\b(?>(?:[^<]+|<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>|<(?!/head\b|body\b))*)"
         r"(?:</head\s*>|(?=<body\b))")
_UNSEEN = re.compile(_HEAD + r"|<!--.*?(?:-->|\Z)|<title\b[^>]*>.*?</title\s*>"
                     r"|<(script|style|template|noscript)\b.*?(?:</\2\s*>|\Z)", re.I | re.S)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!][^>]*>", re.I)
_SPACES = re.compile(r"[^\S\n ][^\S\n]*| [^\S\n]+")  # all but single blanks
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_LANG = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_READ = "metadata string, text string"


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    text = _TAG.sub("", _BLOCK.sub("\n", _UNSEEN.sub(" ", page)))
    lines = (line.strip() for line in _SPACES.sub(" ", html.unescape(text)).split("\n"))
    return "\n".join(line for line in lines if line)


def page_fields(page: str) -> str:
    """Title, language and links of an HTML page, one field a line."""
    one_line = lambda s: " ".join(html.unescape(s).split())
    fields = [(name, m[1]) for name, m in (("title", _TITLE.search(page)), ("language", _LANG.search(page))) if m]
    fields += [("outlink", next(x for x in (*m.groups(), "") if x is not None)) for m in _LINK.finditer(page)]
    return "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields)


def _read(pages: pa.Array) -> pa.Array:
    texts = [p or "" for p in pages.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([page_fields(p) for p in texts], pa.string()),
                                       pa.array([page_text(p) for p in texts], pa.string())], ["metadata", "text"])


def record_id(*parts: Column) -> Column:
    """A name-based record id: the same parts always give the same id."""
    h = F.md5(F.to_json(F.struct(*(p.alias(f"p{i}") for i, p in enumerate(parts)))))
    piece = lambda at, n: F.substring(h, at, n)
    return F.concat(F.lit("<urn:uuid:"), piece(1, 8), F.lit("-"), piece(9, 4), F.lit("-3"), piece(14, 3), F.lit("-8"),
                    piece(18, 3), F.lit("-"), piece(21, 12), F.lit(">"))


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def responses(pages: DataFrame, captured: str) -> DataFrame:
    """``pages(page_id, url, html)`` as response records captured at the instant ``captured``.

    A null page is an empty one; a null url stays null.  Rows that are the same are one capture and
    share their record id.
    """
    body = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", body.alias("payload"), digest(body).alias("payload_digest"))
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ")
    return read.select(
        record_id(F.col("page_id"), F.col("url"), F.col("payload_digest")).alias("record_id"), F.col("url").alias("target_uri"),
        F.lit(captured).alias("date"), F.concat(status, F.octet_length("payload").cast("string"), F.lit("\r\n")).alias("http_headers"),
        "payload", "payload_digest")


def derive(captures: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each row of ``captures``, which ``responses`` describes.

    Columns: ``record_type, record_id, refers_to, concurrent_to, target_uri, date, content_type,
    source_headers, source_digest, block_digest, block``.  Other columns are left out.
    """
    read = captures.withColumn("read", F.arrow_udf(_read, _READ)("payload"))
    ids = {kind: record_id(F.lit(kind), F.col("record_id")) for kind in ("metadata", "conversion")}
    headers = F.regexp_replace(F.coalesce("http_headers", F.lit("")), r"(?m)^(?=[^\r\n])", "source-header: ")
    records = F.array(
        F.struct(F.lit("metadata").alias("record_type"), ids["metadata"].alias("record_id"),
                 ids["conversion"].alias("concurrent_to"), F.lit("application/warc-fields").alias("content_type"),
                 F.concat(headers, "read.metadata").alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), ids["conversion"].alias("record_id"),
                 ids["metadata"].alias("concurrent_to"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 F.col("read.text").alias("block")))
    out = read.select(F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("http_headers").alias("source_headers"),
                      F.col("payload_digest").alias("source_digest"), F.explode(records).alias("r"))
    return out.select("r.record_type", "r.record_id", "refers_to", "r.concurrent_to", "target_uri", "date", "r.content_type",
                      "source_headers", "source_digest", digest(F.col("r.block")).alias("block_digest"), "r.block")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``derive`` as compressed WARC 1.1 files in the folder ``path``."""
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Concurrent-To", F.col("concurrent_to")),
        field("WARC-Target-URI", F.col("target_uri")), field("WARC-Date", F.col("date")),
        field("WARC-Source-Payload-Digest", F.col("source_digest")), field("WARC-Block-Digest", F.col("block_digest")),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), "block")
    records.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
