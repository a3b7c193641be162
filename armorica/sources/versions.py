"""Versions of a set of tables that share the files which did not change.

A table is a list of Parquet folders that are written once and never changed:

    <root>/tables/<table>/<id>/     rows that one change wrote
    <root>/_published/              for each version, a row per table: its folders, row count and last id

An append adds a folder, a replaced table gets a new one, and all other tables keep theirs.  Rows that are
altered or removed cost a rewrite of the files that hold them, not of the table.  Soft-deleted rows (those with
a ``deleted_at``) lie in files of their own, so a purge leaves the files of live rows alone.  A version becomes visible only when its rows under ``_published`` are
written, after all its tables, and readers take the newest; a job that fails before leaves the current
version as it was.  Earlier versions stay readable.  One job at a time may change a set of tables; ``publish``
refuses a change whose base is no longer the current version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PUBLISHED = ("version long, table_name string, is_report boolean, folders array<string>, row_count long, "
             "last_id long, keys array<string>, unkeyed array<string>, published_at timestamp")


@dataclass(frozen=True)
class Stored:
    """Where a table's rows lie, how many they are, and the highest id that any of its rows ever had.

    ``folders`` may also name single files.  ``keys`` are folders with the keys of all rows but those in the
    folders of ``unkeyed``, see ``Change.keys``.
    """

    folders: tuple[str, ...]
    row_count: int
    last_id: int
    is_report: bool = False
    keys: tuple[str, ...] = ()
    unkeyed: tuple[str, ...] = ()


def _measures(rows: DataFrame) -> list[Column]:
    """Row count and highest id; a table's id is its first column, if that holds integers."""
    first, kind = rows.dtypes[0]
    highest = F.max(F.col(f"`{first}`")) if kind in ("int", "bigint") else F.lit(0)
    return [F.count(F.lit(1)).alias("row_count"), F.coalesce(highest, F.lit(0)).cast("long").alias("last_id")]


def _bucketed(path: str) -> str:
    """Name under which a session knows a folder of keys; only tables with a name can have buckets."""
    return f"keys_{path.split('/')[-2]}"


class CatalogStore:
    """Tables that are published together under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def published(self) -> DataFrame:
        """All published tables of all versions, as ``PUBLISHED`` lists them."""
        try:
            return self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/_published")
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], PUBLISHED)

    def current_version(self) -> int:
        """Number of the newest version; 0 when nothing is published."""
        return self.published().agg(F.max("version")).first()[0] or 0

    def history(self) -> DataFrame:
        """``version, table_name, row_count, is_current`` of every table in every published version."""
        tables = self.published().filter("not is_report")
        return tables.select("version", "table_name", "row_count",
                             (F.col("version") == self.current_version()).alias("is_current"))

    def stored(self, version: int | None = None) -> tuple[int, dict[str, Stored]]:
        """Number and tables of the given version, or of the current one; 0 and none if there is none."""
        found = self.published() if version is None else self.published().filter(F.col("version") == version)
        tables = F.collect_list(F.struct("table_name", "folders", "row_count", "last_id", "is_report", "keys", "unkeyed"))
        newest = found.groupBy("version").agg(tables.alias("tables")).orderBy(F.desc("version")).first()
        if newest is None:
            return 0, {}
        return newest.version, {
            t.table_name: Stored(tuple(t.folders), t.row_count, t.last_id, t.is_report, tuple(t.keys), tuple(t.unkeyed))
            for t in newest.tables}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table or report of the given version, or of the current one."""
        _, stored = self.stored(version)
        if name not in stored:
            raise FileNotFoundError(f"no published table {name} under {self.root}")
        return self.spark.read.parquet(*stored[name].folders)

    def change(self) -> Change:
        """Begin the next version, which has the tables of the current one until they are changed."""
        return Change(self)

    def write_and_publish(self, tables: dict[str, DataFrame]) -> int:
        """Publish a version in which these tables have these rows."""
        change = self.change()
        for name, rows in tables.items():
            change.replace(name, rows)
        return change.publish()


class Change:
    """The next version of a ``CatalogStore`` while its tables are written."""

    def __init__(self, store: CatalogStore):
        self.store = store
        self.base, tables = store.stored()
        self.tables = {name: t for name, t in tables.items() if not t.is_report}

    def _write(self, name: str, rows: DataFrame) -> Stored:
        folder, seen = f"{self.store.root}/tables/{name}/{uuid.uuid4().hex}", Observation()
        if "deleted_at" not in rows.columns:
            rows.observe(seen, *_measures(rows)).write.parquet(folder)
            folders = (folder,)
        else:
            deleted = F.col("deleted_at").isNotNull()
            observed = rows.observe(seen, *_measures(rows), F.count_if(deleted).alias("deleted"))
            observed.withColumn("is_deleted", deleted).write.partitionBy("is_deleted").parquet(folder)
            parts = {"false": seen.get["row_count"] - seen.get["deleted"], "true": seen.get["deleted"]}
            folders = tuple(f"{folder}/is_deleted={part}" for part, n in parts.items() if n)
            if not folders:  # an empty table needs a file that tells its columns
                folders = (f"{folder}/empty",)
                rows.limit(0).write.parquet(folders[0])
        return Stored(folders, seen.get["row_count"], seen.get["last_id"], unkeyed=folders)

    def read(self, name: str) -> DataFrame:
        """A table as this version has it so far."""
        return self.store.spark.read.parquet(*self.tables[name].folders)

    def last_id(self, name: str) -> int:
        """The highest id that a row of the table ever had, also if the row was deleted since."""
        return self.tables[name].last_id if name in self.tables else 0

    def adopt(self, name: str, path: str, is_report: bool = False) -> None:
        """Take a Parquet table, or report, as it lies at ``path``, without copying it."""
        rows = self.store.spark.read.parquet(path)
        self.tables[name] = Stored((path,), *rows.agg(*_measures(rows)).first(), is_report, unkeyed=(path,))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Give a table new rows, which may be derived from its present ones; returns them as stored."""
        new = self._write(name, rows)
        self.tables[name] = replace(new, last_id=max(new.last_id, self.last_id(name)))
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table, whose files stay as they are; returns the added rows as stored."""
        old = self.tables[name]
        new = self._write(name, rows.to(self.read(name).schema))
        self.tables[name] = replace(old, folders=old.folders + new.folders, row_count=old.row_count + new.row_count,
                                    last_id=max(old.last_id, new.last_id), unkeyed=old.unkeyed + new.folders)
        return self.store.spark.read.parquet(*new.folders)

    def alter(self, name: str, key: str, keys: DataFrame, values: dict[str, Column] | None = None,
              where: str = "true") -> DataFrame:
        """Remove the rows whose ``key`` is in the one column of ``keys``, or give them ``values``.

        ``where`` may exempt some of these rows.  Only the files that hold such rows are written anew.  Returns the table.
        """
        old, spark = self.tables[name], self.store.spark
        keys = keys.select(F.col(keys.columns[0]).alias(key)).distinct().withColumn("is_hit", F.lit(True))

        def marked(rows: DataFrame) -> DataFrame:
            return rows.join(keys, key, "left").withColumn("is_hit", F.coalesce(F.col("is_hit") & F.expr(where), F.lit(False)))

        files = marked(self.read(name).select("*", F.col("_metadata.file_path").alias("file"))).groupBy("file").agg(
            F.count(F.lit(1)).alias("n"), F.bool_or("is_hit").alias("is_hit")).collect()
        touched = {f.file: f.n for f in files if f.is_hit}
        if not touched:
            return self.read(name)
        rows = spark.read.parquet(*touched)
        values = values or {}
        rows = (marked(rows) if values else marked(rows).filter("not is_hit")).select(*[
            F.when(F.col("is_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in rows.columns])
        new = self._write(name, rows)
        folders = (*(f.file for f in files if not f.is_hit), *(new.folders if new.row_count or len(touched) == len(files) else ()))
        self.tables[name] = Stored(folders, old.row_count - sum(touched.values()) + new.row_count, max(old.last_id, new.last_id), unkeyed=folders)
        return self.read(name)

    def keys(self, name: str, key: Column) -> list[DataFrame]:
        """The distinct values of ``key`` in a table, as tables with a column ``key`` of text.

        They are stored in buckets, so a join on them shuffles only its other side.  Rows that were
        appended since the last call get a table of their own; no others are read, unless rows were
        altered or removed.  A table has one such key.
        """
        table, spark = self.tables[name], self.store.spark
        if table.unkeyed:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            path = f"{self.store.root}/keys/{name}/{uuid.uuid4().hex}/{buckets}"
            rows = spark.read.parquet(*table.unkeyed).select(key.alias("key")).distinct().repartition(buckets, "key")
            rows.write.bucketBy(buckets, "key").sortBy("key").option("path", path).saveAsTable(_bucketed(path))
            table = self.tables[name] = replace(table, keys=(*table.keys, path), unkeyed=())
        for path in table.keys:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {_bucketed(path)} (key STRING) USING parquet CLUSTERED BY (key) "
                      f"SORTED BY (key) INTO {path.rsplit('/', 1)[1]} BUCKETS LOCATION '{path}'")
        return [spark.table(_bucketed(path)) for path in table.keys]

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Store what the change has to tell; it belongs to this version alone."""
        self.tables[name] = replace(self._write(name, rows), is_report=True)
        return self.read(name)

    def publish(self) -> int:
        """Make this the current version and return its number."""
        if self.store.current_version() != self.base:
            raise RuntimeError(f"{self.store.root} was changed since version {self.base}")
        now = datetime.now(timezone.utc)
        rows = [(self.base + 1, name, t.is_report, list(t.folders), t.row_count, t.last_id, list(t.keys), list(t.unkeyed), now) for name, t in self.tables.items()]
        self.store.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.store.root}/_published")
        return self.base + 1
