"""Read a source live, else from its last snapshot, else as an empty table of its schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from armorica.sources.versions import CatalogStore

LIVE, SNAPSHOT, EMPTY = "live", "snapshot", "empty"


@dataclass
class Sourced:
    """A source's rows and the tier they came from."""

    name: str
    rows: DataFrame
    tier: str


def read_with_fallback(spark: SparkSession, name: str, live: Callable[[], DataFrame], snapshot_root: str,
                       schema: T.StructType) -> Sourced:
    """Try the live reader; on success save a new snapshot and read it back.

    When the live source cannot be read, the newest published snapshot is used; when there is
    none, an empty table of ``schema``.  Only read failures fall back: other errors propagate.
    """
    store = CatalogStore(spark, f"{snapshot_root.rstrip('/')}/{name}")
    try:
        version = store.write_and_publish({name: live()})
        return Sourced(name, store.read(name, version), LIVE)
    except (AnalysisException, FileNotFoundError):
        pass
    try:
        return Sourced(name, store.read(name), SNAPSHOT)
    except (AnalysisException, FileNotFoundError):
        return Sourced(name, spark.createDataFrame([], schema), EMPTY)
