"""Readers for the input tables.

Every reader applies a fixed schema, so Parquet scans read only the declared
columns and Catalyst can push filters and projections into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.schema import (
    CATEGORY_RULES_SCHEMA,
    FEED_SCHEMA,
    INVOICE_SCHEMA,
    SEGMENT_CODES_SCHEMA,
)

#: Rows of a local frame that are converted at a time.
FRAME_ROWS = 10_000


def spread(df: DataFrame) -> DataFrame:
    """``df`` itself, or spread round-robin over the cluster's cores when
    its scan has fewer splits than cores.

    A file is split by row groups, so one large row group pins all per-line
    work (time parsing, cleaning, writing) to a single task.  Large inputs
    have many splits and are left as they are, with no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw export under its fixed eight-column schema.  Any file format
    Spark reads works (``parquet``, ``csv`` with ``header=True``, ``json``)."""
    return spread(spark.read.schema(INVOICE_SCHEMA).format(fmt).options(**options).load(path))


#: Turns batches of rows that name pieces of an export into local frames.
FrameLoader = Callable[[Iterator[pa.RecordBatch]], Iterator[pd.DataFrame]]


def _typed_columns(frame: pd.DataFrame) -> list[list]:
    kinds = {"string": str, "int": int, "double": float}
    return [
        [None if pd.isna(v) else kinds[field.dataType.simpleString()](v) for v in frame.iloc[:, i]]
        for i, field in enumerate(INVOICE_SCHEMA.fields)
    ]


def invoice_lines_from_pandas(spark: SparkSession, frame: pd.DataFrame) -> DataFrame:
    """A local pandas frame of export lines, columns taken by position.
    Missing values of any kind become NULL."""
    return spark.createDataFrame(list(zip(*_typed_columns(frame))), schema=INVOICE_SCHEMA)


def invoice_lines_from_frames(pieces: DataFrame, load: FrameLoader) -> DataFrame:
    """Export lines that a client library hands out as local pandas frames.

    The rows of ``pieces`` name the frames, by path or date for example; ``load``
    runs on the executors, gets them in batches and yields the frames, so that
    none passes through the driver.  Columns are taken by position and missing
    values of any kind become NULL, whatever type a frame gave the column."""
    schema = to_arrow_schema(INVOICE_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in load(batches):
            for start in range(0, len(frame), FRAME_ROWS):
                columns = _typed_columns(frame.iloc[start : start + FRAME_ROWS])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return pieces.mapInArrow(read, INVOICE_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The late-delivery feed under its fixed eleven-column schema, with the
    arrival time as a (UTC-session) timestamp."""
    raw = spread(spark.read.schema(FEED_SCHEMA).parquet(path))
    return raw.withColumn("received_at", F.col("received_at").cast("timestamp"))


def read_category_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATEGORY_RULES_SCHEMA).parquet(path)


def read_segment_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_CODES_SCHEMA).parquet(path)


@dataclass
class Inputs:
    """The input tables of one data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    @property
    def invoice_lines(self) -> DataFrame:
        return read_invoice_lines(self.spark, self.path("invoice_lines"))

    @property
    def invoice_updates(self) -> DataFrame:
        return read_feed(self.spark, self.path("invoice_updates"))

    @property
    def category_rules(self) -> DataFrame:
        return read_category_rules(self.spark, self.path("category_rules"))

    @property
    def segment_codes(self) -> DataFrame:
        return read_segment_codes(self.spark, self.path("segment_codes"))
