"""Reading and replacing tables in Parquet folders, the Spark catalog or a JDBC database.

``read_source`` and ``replace_target`` let the jobs' inputs and outputs live
wherever a team keeps them. JDBC reads are split into parallel range reads
when a numeric partition column is given, so a large table is not pulled
through one connection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source(
    spark: SparkSession,
    source: str,
    query: str | None = None,
    jdbc_options: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table by location: a JDBC URL (``jdbc:...``), a catalog name, or a Parquet path.

    For JDBC, ``source`` is the URL and ``query`` is either a table name or a
    SELECT statement.
    """
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source)
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        if query and query.lstrip().lower().startswith("select"):
            reader = reader.option("query", query)
        else:
            reader = reader.option("dbtable", query)
            if partition_column:
                reader = (
                    reader.option("partitionColumn", partition_column)
                    .option("lowerBound", lower_bound)
                    .option("upperBound", upper_bound)
                    .option("numPartitions", num_partitions)
                )
        return reader.load()
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source)
    return spark.read.parquet(source)


def replace_target(df: DataFrame, target: str, table: str | None = None, jdbc_options: dict | None = None) -> None:
    """Replace a table's rows and schema: a JDBC table, a catalog table, or a Parquet folder.

    Parquet folders are better served by ``TableStore.replace``, which keeps
    the previous version readable until the new one has committed.
    """
    if target.startswith("jdbc:"):
        writer = df.write.format("jdbc").mode("overwrite").option("url", target).option("dbtable", table)
        for k, v in (jdbc_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    elif "/" not in target:
        df.write.mode("overwrite").saveAsTable(target)
    else:
        df.write.mode("overwrite").parquet(target)


class CatalogTables:
    """Named tables of the session's catalogue, each replaced as a whole.

    A new version is written to a folder of its own under ``root`` before the name
    points to it, so a failed write leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        self.spark.catalog.createTable(name, path, "parquet")
        return self.read(name)

    def columns(self, names: list[str]) -> DataFrame:
        """table_name, ordinal, column_name, data_type, n_rows and n_missing of every column of the named tables."""
        found = []
        for name in names:
            if self.spark.catalog.tableExists(name):
                df = self.read(name)
                *missing, n = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns], F.count(F.lit(1))).first()
                found += [(name, i, f.name, f.dataType.simpleString(), n, m) for i, (f, m) in enumerate(zip(df.schema.fields, missing), 1)]
        return self.spark.createDataFrame(found, "table_name string, ordinal int, column_name string, data_type string, n_rows bigint, n_missing bigint")
