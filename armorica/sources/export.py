"""Publish views as JSON objects, one per line, with every field present."""

from __future__ import annotations

from pyspark.sql import DataFrame

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_json(view: DataFrame, path: str) -> None:
    """Write the view as a JSON-lines folder, replacing the previous export."""
    view.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
