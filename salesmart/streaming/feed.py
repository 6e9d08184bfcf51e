"""Streaming ingest and aggregates over the feed folder.

The feed folder is read as a file stream under the fixed feed schema.  Each
micro-batch is handled in ``foreachBatch`` and its output is written to its
own epoch partition, replacing it: if the job stops and
restarts from its checkpoint, a replayed epoch rewrites exactly its own
partition, so no row is lost or doubled.

What the stream has seen lives in its checkpointed state store, spread over the
partitions by hash (use the RocksDB state store provider for large state): the
ids of all messages, so that re-sent ones are dropped however long ago the first
copy came, and for distinct counts every (key, value) pair.  A pair that is new
adds one to its key's count.  So a micro-batch never reads earlier lines, and a
hot key (a day or country with most lines) never sits in one task.  A replayed
epoch sees the state as it was before that epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, line_total, to_cents
from salesmart.operators import cleaning
from salesmart.schema import BRONZE_COLUMNS, FEED_COLUMNS, FEED_SCHEMA
from salesmart.sources.store import TableStore

EPOCH = "_epoch"
FEED_BRONZE_COLUMNS = BRONZE_COLUMNS + FEED_COLUMNS


def read_feed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """The feed folder as a stream of Parquet files under the fixed schema.  A
    micro-batch takes ``files_per_batch`` new files or, if it is given, as many
    as ``bytes_per_batch`` hold."""
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    stream = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", pattern).option(*limit).parquet(folder)
    return stream.withColumn("received_at", F.col("received_at").cast("timestamp"))


def _same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        one = left[c].eqNullSafe(right[c])
        cond = one if cond is None else cond & one
    return cond


def new_messages(batch: DataFrame, store: TableStore, epoch: int, name: str = "bronze_stream") -> DataFrame:
    """Valid feed rows of this micro-batch (messages new to the stream),
    saved to epoch partition ``epoch`` of ``name``; returns the saved rows."""
    fresh = cleaning.clean_lines(batch).select(*FEED_BRONZE_COLUMNS).checkpoint(eager=True)
    store.write_partition(fresh, name, EPOCH, epoch)
    return fresh


def quarantine(batch: DataFrame, store: TableStore, epoch: int, name: str = "quarantine_stream") -> None:
    """Rows of this micro-batch failing the bronze tests, with the reason."""
    store.write_partition(cleaning.quarantine_lines(batch), name, EPOCH, epoch)


@dataclass
class RunningAggregate:
    """A grouped aggregate, saved as table ``name`` and kept current.

    ``rows`` prepares the valid lines (filter and derived columns);
    ``sums`` are additive measures, ``distincts`` name a column whose
    distinct non-NULL values are counted per key, and ``maxes`` are running
    maxima."""

    name: str
    keys: list[str]
    rows: Callable[[DataFrame], DataFrame]
    sums: dict[str, Column] = field(default_factory=dict)
    distincts: dict[str, str] = field(default_factory=dict)
    maxes: dict[str, Column] = field(default_factory=dict)

    def pairs(self, messages: DataFrame, measure: str) -> DataFrame:
        """The (key, value) pair that each valid line of the stream has for a
        distinct count, as ``seen``, with the message itself."""
        whole = cleaning.clean_lines(messages.withColumn("message", F.struct(*messages.columns)))
        value = self.distincts[measure]
        return self.rows(whole).where(F.col(value).isNotNull()).select(
            F.lit(f"{self.name}.{measure}").alias("kind"), F.to_json(F.struct(*self.keys, value)).alias("seen"), "message"
        )

    def delta(self, new_rows: DataFrame, first_seen: DataFrame) -> DataFrame:
        """What a micro-batch adds.  ``first_seen``: its rows of first_seen_rows."""
        rows = self.rows(new_rows)
        aggs = [e.alias(n) for n, e in self.sums.items()] + [e.alias(n) for n, e in self.maxes.items()]
        out = rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        for measure in self.distincts:
            new = first_seen.where(F.col("kind") == f"{self.name}.{measure}").select("message.*")
            counted = self.rows(cleaning.clean_lines(new)).groupBy(*self.keys).agg(F.count(F.lit(1)).alias(measure))
            out = out.join(counted, _same(out, counted, self.keys), "left").select(
                *[out[c] for c in out.columns], F.coalesce(counted[measure], F.lit(0)).alias(measure)
            )
        return out.drop("_rows")

    def current(self, parts: DataFrame) -> DataFrame:
        """The aggregate of all that ``parts`` were computed from."""
        aggs = [F.sum(n).alias(n) for n in self.sums] + [F.sum(n).alias(n) for n in self.distincts]
        aggs += [F.max(n).alias(n) for n in self.maxes]
        return parts.groupBy(*self.keys).agg(*aggs)

    def update(self, store: TableStore, delta: DataFrame, epoch: int) -> None:
        """Add a micro-batch to the saved table, unless it is already in there."""
        if store.exists(self.name):
            saved = store.read(self.name)
            last = saved.agg(F.max(EPOCH)).first()[0]
            if last is not None and last >= epoch:
                return
            delta = saved.drop(EPOCH).unionByName(delta)
        store.write(self.current(delta).withColumn(EPOCH, F.lit(epoch).cast("long")), self.name)


def first_seen_rows(messages: DataFrame, aggregates: list[RunningAggregate] = ()) -> DataFrame:
    """The stream's messages (kind ``message``) and the pairs that aggregates
    count, each only where it comes for the first time."""
    rows = messages.select(
        F.lit("message").alias("kind"), F.col("msg_id").cast("string").alias("seen"), F.struct(*messages.columns).alias("message")
    )
    for agg in aggregates:
        for measure in agg.distincts:
            rows = rows.union(agg.pairs(messages, measure))
    return rows.dropDuplicates(["kind", "seen"])


def process_batch(
    first_seen: DataFrame,
    epoch: int,
    store: TableStore,
    aggregates: list[RunningAggregate] = (),
    on_rows: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Handle one micro-batch of what is new to the stream: quarantine
    rejects and store valid lines under partition ``epoch``, and bring each
    aggregate up to date.  Running it again for the same epoch changes nothing."""
    first_seen = first_seen.persist()  # read several times, deduplication included
    batch = first_seen.where("kind = 'message'").select("message.*")
    quarantine(batch, store, epoch)
    fresh = new_messages(batch, store, epoch)
    for agg in aggregates:
        agg.update(store, agg.delta(fresh, first_seen), epoch)
    first_seen.unpersist()
    if on_rows is not None:
        on_rows(fresh, epoch)


def run_feed_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    aggregates: list[RunningAggregate] = (),
    on_rows: Callable[[DataFrame, int], None] | None = None,
    pattern: str = "invoice_updates*.parquet",
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
) -> None:
    """Consume the new files of the feed folder from the checkpoint on,
    maintaining the stored lines, the quarantine, the given aggregates and
    ``on_rows``; returns when no new file is left.  Run it again (after a
    stop, or when files arrived) to continue from the checkpoint."""
    stream = first_seen_rows(read_feed_stream(spark, folder, pattern, files_per_batch, bytes_per_batch), aggregates)
    query = (
        stream.writeStream.foreachBatch(lambda batch, epoch: process_batch(batch, epoch, store, aggregates, on_rows))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _with_cents(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_cents", to_cents(line_total("Quantity", "UnitPrice")))


def daily_revenue_aggregate() -> RunningAggregate:
    def rows(df):
        return _with_cents(df).where(F.col("InvoiceDate").isNotNull()).withColumn("Date", F.to_date("InvoiceDate"))

    return RunningAggregate(
        "daily_revenue_totals", ["Date"], rows,
        sums={"_cents": F.sum("_cents"), "DailyLines": F.count(F.lit(1))},
        distincts={"DailyOrders": "InvoiceNo", "DailyCustomers": "CustomerID"},
    )


def country_month_aggregate() -> RunningAggregate:
    def rows(df):
        dated = _with_cents(df).where(F.col("InvoiceDate").isNotNull())
        return dated.withColumns({"Year": F.year("InvoiceDate"), "Month": F.month("InvoiceDate")})

    return RunningAggregate(
        "country_month_totals", ["Country", "Year", "Month"], rows,
        sums={"_cents": F.sum("_cents"), "Lines": F.count(F.lit(1))},
        distincts={"Orders": "InvoiceNo", "Customers": "CustomerID"},
    )


def customer_aggregate() -> RunningAggregate:
    def rows(df):
        return _with_cents(df).where(F.col("_cents") > 0)

    return RunningAggregate(
        "customer_totals", ["CustomerID", "Country"], rows,
        sums={"_cents": F.sum("_cents"), "Lines": F.count(F.lit(1))},
        distincts={"Frequency": "InvoiceNo"},
        maxes={"LastPurchase": F.max("InvoiceDate")},
    )


def daily_revenue(current: DataFrame) -> DataFrame:
    return current.select(
        "Date", from_cents("_cents").alias("DailyRevenue"), F.col("DailyLines").cast("long").alias("DailyLines"),
        F.col("DailyOrders").cast("long").alias("DailyOrders"), F.col("DailyCustomers").cast("long").alias("DailyCustomers"),
    )


def country_month_revenue(current: DataFrame) -> DataFrame:
    return current.select(
        "Country", "Year", "Month", from_cents("_cents").alias("Revenue"), F.col("Lines").cast("long").alias("Lines"),
        F.col("Orders").cast("long").alias("Orders"), F.col("Customers").cast("long").alias("Customers"),
    )


def customer_metrics(current: DataFrame) -> DataFrame:
    return current.select(
        "CustomerID", "Country", F.col("Frequency").cast("long").alias("Frequency"),
        from_cents("_cents").alias("Monetary"), F.col("Lines").cast("long").alias("Lines"), "LastPurchase",
    )
