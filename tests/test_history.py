"""Segment history: merging month ends one at a time gives the runs counted
by hand, and a second run changes nothing."""

from datetime import date

from pyspark.sql import functions as F

from salesmart.operators import history
from salesmart.plans import jobs
from tests.helpers import data_dir


def test_month_end_metrics_equal_as_of_metrics(spark):
    run = jobs.layers(spark, data_dir("sf0.001"))
    snap = history.month_end_metrics(run.silver, date(2023, 6, 30), date(2023, 6, 30))
    from salesmart.operators import customers

    direct = customers.customer_metrics(run.silver, as_of="2023-07-01 00:00:00").where(F.col("LastPurchase").isNotNull())
    a = sorted((r.CustomerID, r.Country, r.Recency, r.Frequency, r.Monetary) for r in snap.collect())
    b = sorted((r.CustomerID, r.Country, r.Recency, r.Frequency, r.Monetary) for r in direct.collect())
    assert a == b


def test_history_equals_counted_runs_and_a_second_run_changes_nothing(spark):
    folder, ends = data_dir("sf0.001"), history.month_ends(date(2022, 1, 31), date(2023, 12, 31))
    run = jobs.layers(spark, folder)
    snapshots = history.scored_snapshots(history.month_end_metrics(run.silver, ends[0], ends[-1]), run.inputs.segment_codes)
    segments = {(r.CustomerID, r.Country, r.snapshot): r.CustomerSegment for r in snapshots.collect()}
    expected = []
    for who in {k[:2] for k in segments}:
        runs = []
        for end, before in zip(ends, [None, *ends]):
            now = segments.get((*who, end))
            if now and runs and runs[-1][0] == now and runs[-1][2] == before:
                runs[-1][2] = end
            elif now:
                runs.append([now, end, end])
        expected += [(*who, *r, r[2] == ends[-1]) for r in runs]
    for _ in range(2):
        assert sorted(map(tuple, jobs.customer_segment_history(spark, folder).collect())) == sorted(expected)
