"""Reading corpus tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, saved in the shared checkpoint folder, so that a lost
    executor costs a reread and no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_one_column(docs: DataFrame) -> DataFrame:
    """All columns of the documents inside one, named document, so that none can
    clash with what an operator adds.  ``select("document.*")`` undoes it."""
    return docs.select(F.struct("*").alias("document"))


def texts_only(docs: DataFrame) -> DataFrame:
    """The document columns that text operators read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
