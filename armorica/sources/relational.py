"""Relational sources and sinks over JDBC, read in parallel ranges of a numeric key.

Any database with a JDBC driver on the cluster's class path works; the catalogue's own tables
are normally kept as versioned Parquet (``armorica.sources.versions``) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_relational(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table or a ``(SELECT ...) q`` subquery; with a partition column, in parallel ranges.

    The range bounds come from one small MIN/MAX query, so every row is read exactly once.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                  f"FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def write_relational(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
                     properties: dict | None = None) -> None:
    """Write rows in batches from every partition in parallel."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)


def communes_with_department_sql(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Communes joined to their department in the database, in (department id, name) order."""
    communes = read_relational(spark, url, "Commune", "commune_id", properties=properties)
    departments = read_relational(spark, url, "Department", properties=properties)
    return communes.join(departments, "department_id").orderBy("department_id", "nom_commune")
