"""The table store: schema merging, stopped writes, partition replacement, SQL over
saved tables, and tables and streams that last from one run to the next."""

import pytest

from pyspark.sql import functions as F

from salesmart.plans import jobs, streams
from salesmart.plans.layers import ALL_TABLES
from tests.helpers import data_dir


def test_merge_schema_keeps_old_and_new_columns(spark, store):
    store.write(spark.createDataFrame([(1, "a")], "id int, old string"), "x", merge_schema=True)
    stored = store.write(spark.createDataFrame([(2, 2.5)], "id int, new double"), "x", merge_schema=True)
    assert stored.columns == ["id", "old", "new"]
    assert [tuple(r) for r in stored.collect()] == [(2, None, 2.5)]


def test_only_the_named_partitions_are_replaced(spark, store):
    rows = [(2023, m, float(m)) for m in (1, 2, 3)] + [(None, None, 0.5)]
    schema = "Year int, Month int, v double"
    store.write(spark.createDataFrame(rows, schema), "p", ["Year", "Month"])
    files = {r[0] for r in store.read("p").where("Month = 1").select(F.input_file_name()).collect()}
    changed = [{"Year": 2023, "Month": 2}, {"Year": 2023, "Month": 3}, {"Year": None, "Month": None}]
    # the new rows may come from the table itself; nothing is left of March
    new = store.read("p").where("Month = 2 or Month is null").withColumn("v", F.col("v") * 10)
    store.replace_partitions(new, "p", changed)
    assert sorted((r.Month or 0, r.v) for r in store.read("p").collect()) == [(0, 5.0), (1, 1.0), (2, 20.0)]
    assert {r[0] for r in store.read("p").where("Month = 1").select(F.input_file_name()).collect()} == files
    store.replace_partitions(new.where("false"), "p", changed)
    assert [(r.Month, r.v) for r in store.read("p").collect()] == [(1, 1.0)]


def test_a_replacement_stopped_between_drop_and_rename_is_finished(spark, store):
    store.write(spark.range(3), "x")
    spark.sql(f"ALTER TABLE {store.full_name('x')} RENAME TO {store.full_name('x__next')}")
    assert store.read("x").count() == 3
    store.write(spark.range(4), "x")
    assert store.read("x").count() == 4 and store.tables() == ["x"]


def test_sql_over_saved_tables(spark):
    folder = data_dir("sf0.001")
    run = jobs.layers(spark, folder, persist=True)
    run.build_all()
    by_sql = run.store.sql(
        "SELECT CustomerSegment, COUNT(*) AS CustomerCount FROM gold_customers GROUP BY CustomerSegment"
    )
    by_api = run.gold_customers.groupBy("CustomerSegment").agg(F.count(F.lit(1)).alias("CustomerCount"))
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, by_api.collect()))
    assert set(run.store.tables()) >= {"bronze", "silver", "gold_customers", "gold_daily"}


def test_a_stopped_write_leaves_the_table_as_it_was(spark, store):
    assert not store.exists("x")
    store.write(spark.range(3), "x")
    held = store.read("x")
    broken = spark.range(0, 100, 1, 4).selectExpr("IF(id = 99, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        store.write(broken, "x")
    assert store.read("x").count() == 3
    store.write(spark.range(5), "x")
    assert (store.read("x").count(), held.count()) == (5, 3)


def test_appended_columns_are_read_and_empty_partitions_keep_the_columns(spark, store):
    store.write(spark.range(3), "x")
    store.append(spark.range(2).selectExpr("id", "'new' AS more"), "x")
    assert sorted(r.more or "" for r in store.read("x").collect()) == ["", "", "", "new", "new"]
    store.write_partition(spark.range(0), "p", "day", 1)
    assert store.read("p").columns == ["id", "day"] and store.read("p").count() == 0


def test_a_second_run_replaces_all_tables(spark, store):
    spark.catalog.setCurrentDatabase(store.database)
    try:
        first = sorted(map(tuple, jobs.run_all_layers(spark, data_dir()).collect()))
        before = {t: store.read(t).drop("created_at").checkpoint() for t in ALL_TABLES}
        assert sorted(map(tuple, jobs.run_all_layers(spark, data_dir()).collect())) == first
        assert store.tables() == sorted(ALL_TABLES)
        for name, rows in before.items():
            now = store.read(name).drop("created_at")
            assert now.exceptAll(rows).count() == rows.exceptAll(now).count() == 0
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_a_stream_goes_on_where_it_ended(spark, tmp_path):
    feed = spark.read.parquet(f"{data_dir()}/invoice_updates.parquet")
    for table in ("invoice_lines", "category_rules"):
        spark.read.parquet(f"{data_dir()}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    target, middle = str(tmp_path / "invoice_updates.parquet"), feed.approxQuantile("batch_id", [0.5], 0)[0]
    jobs_run = (streams.streaming_daily_revenue, streams.streaming_silver_upsert)
    content = lambda df: sorted(map(str, df.drop("created_at").collect()))
    feed.where(F.col("batch_id") <= middle).write.parquet(target)
    half = [content(job(spark, str(tmp_path))) for job in jobs_run]
    feed.where(F.col("batch_id") > middle).write.mode("append").parquet(target)
    for job, before in zip(jobs_run, half):
        whole = content(job(spark, str(tmp_path)))
        assert whole == content(job(spark, data_dir())) != before
        assert content(job(spark, str(tmp_path))) == whole


def test_tasks_can_add_their_own_files_to_a_partition(spark, store):
    rows = spark.range(0, 100, 1, 4).withColumn("m", F.col("id") % 2)
    saved = store.write(rows, "own_files", ["m"], gather=False)
    assert sorted(r.id for r in saved.collect()) == list(range(100))
    assert saved.select(F.input_file_name()).distinct().count() == 8
    store.replace_partitions(saved.where("m = 1 and id < 50"), "own_files", [{"m": 1}], gather=False)
    assert sorted(r.id for r in store.read("own_files").collect()) == sorted([*range(0, 100, 2), *range(1, 50, 2)])
