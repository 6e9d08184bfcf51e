"""Saved tables in Spark's catalog.

Tables are external Parquet tables of one database.  Rows are always written
to a new folder inside the database's location, and the catalog is pointed to
it afterwards: the whole table when it is replaced, single partitions when
only those change.  A run that stops before that leaves the table as it was,
and frames read earlier stay valid.  Folders that the catalog no longer names
are never removed here.

How long tables last is up to the session's catalog: with a metastore
(``enableHiveSupport``) they outlive the session, as every Spark table does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder name that Spark gives to a NULL partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableStore:
    """The tables of ``database``, by default the session's current one."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.database = database or spark.catalog.currentDatabase()

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _new_folder(self, name: str) -> str:
        location = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        return f"{location}/{name}/{uuid.uuid4().hex}"

    def exists(self, name: str) -> bool:
        """Whether the table is there.  A replacement that stopped after the
        old table was dropped is finished first."""
        if self.spark.catalog.tableExists(self.full_name(name)):
            return True
        if not self.spark.catalog.tableExists(self.full_name(f"{name}__next")):
            return False
        self.spark.sql(f"ALTER TABLE {self.full_name(f'{name}__next')} RENAME TO {self.full_name(name)}")
        return True

    def schema(self, name: str) -> T.StructType | None:
        return self.read(name).schema if self.exists(name) else None

    def read(self, name: str) -> DataFrame:
        """The table's rows as they are now."""
        self.exists(name)
        return self.spark.table(self.full_name(name))

    def location(self, name: str) -> str:
        """The folder that the table was created in."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name(name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL in which table names mean this store's tables."""
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(text)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    def widen(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` padded with the stored table's columns it lacks (as NULL of
        the stored type), stored columns first in their stored order."""
        old = self.schema(name)
        if old is None:
            return df
        have, stored = set(df.columns), {f.name for f in old.fields}
        cols = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
        return df.select(*cols, *[F.col(c) for c in df.columns if c not in stored])

    def _create(self, name: str, schema: T.StructType, partition_by: Sequence[str], folder: str) -> None:
        by = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} ({_columns(schema)}) USING parquet {by} LOCATION '{folder}'")

    def create(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """An empty table, unless it exists."""
        if not self.exists(name):
            self._create(name, schema, partition_by, self._new_folder(name))

    def write(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), merge_schema: bool = False, gather: bool = True
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows.

        ``partition_by`` lays the table out in folders per value.  The rows
        are rebalanced on those columns first: adaptive execution groups rows
        of one folder into few tasks and splits an oversized folder (a hot
        month) over several tasks instead of one.  With ``gather`` off no row
        is moved and each task adds a file to every folder it has rows of,
        which suits tables too large to be shuffled once more.  ``merge_schema``
        keeps the columns of the old table that ``df`` lacks, filled with NULL."""
        if merge_schema:
            df = self.widen(df, name)
        folder, following = self._new_folder(name), f"{name}__next"
        rows = df.hint("rebalance", *partition_by) if partition_by and gather else df
        rows.write.partitionBy(*partition_by).parquet(folder)
        self.exists(name)  # finish a stopped replacement, so that its name is free
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(following)}")
        self._create(following, df.schema, partition_by, folder)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.full_name(following))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")
        self.spark.sql(f"ALTER TABLE {self.full_name(following)} RENAME TO {self.full_name(name)}")
        return self.read(name).select(*df.columns)

    def _point(self, name: str, values: dict[str, object], folder: str) -> None:
        """Let one partition of the table be the files of ``folder``."""
        spec = ", ".join(f"`{c}` = {'NULL' if v is None else repr(str(v))}" for c, v in values.items())
        table = self.full_name(name)
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
        self.spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")

    def replace_partitions(
        self, df: DataFrame, name: str, partitions: Sequence[dict[str, object]], gather: bool = True
    ) -> None:
        """Replace the given partitions, each named by the values of all
        partition columns, with their rows in ``df``.  ``df`` may read the
        table itself.  Partitions left without rows become empty; all others
        keep their files.  ``gather`` is as in :meth:`write`."""
        if not partitions:
            return
        by, folder = list(partitions[0]), self._new_folder(name)
        rows = df.hint("rebalance", *by) if gather else df
        rows.write.partitionBy(*by).parquet(folder)
        for values in partitions:
            ending = "/".join(f"{c}={NULL_FOLDER if v is None else v}" for c, v in values.items())
            self._point(name, values, f"{folder}/{ending}")

    def write_partition(self, df: DataFrame, name: str, column: str, value: object) -> None:
        """Replace the partition ``column`` = ``value`` with ``df``, which lacks
        that column.  A missing table is begun with it."""
        folder = self._new_folder(name)
        df.write.parquet(folder)
        self.create(name, df.withColumn(column, F.lit(value)).schema, [column])
        self._point(name, {column: value}, folder)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table; columns that it lacks are added to it."""
        have = set(self.read(name).columns)
        new = [f for f in df.schema.fields if f.name not in have]
        if new:
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} ADD COLUMNS ({_columns(T.StructType(new))})")
        self.widen(df, name).write.mode("append").insertInto(self.full_name(name))
