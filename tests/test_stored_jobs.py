"""Jobs run again on a lasting store, and hand-worked rows for odd values. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException

from funnelforge.functions.exprs import trimmed_or_null
from funnelforge.operators import experiments as ab
from funnelforge.operators.events import paid_retention_by_cohort
from funnelforge.operators.models import paid_conversion_forecast
from funnelforge.operators.silver import record_number
from funnelforge.plans import jobs
from funnelforge.sources.io import LayerStore, published_run
from funnelforge.streaming.jobs import bronze_incremental_append_job
from funnelforge.streaming.tables import BatchTable


def test_second_run_replaces_the_first(spark, sf0001, store_dir):
    first = jobs.gold_funnel_overview(spark, sf0001).count()
    store = LayerStore(spark, f"{store_dir}/gold_funnel_overview")
    run = store.latest_run()
    jobs.gold_funnel_overview(spark, sf0001)
    assert store.latest_run() > run
    assert store.read_current("gold_funnel_overview").count() == first
    assert LayerStore(spark, f"{store_dir}/nothing").latest_run() is None


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("gold_csv_export", "csv/gold_funnel_overview.csv"),
        ("silver_partitioned_write", "silver_funnel"),
        ("star_schema_build", "fact_visitor_funnel"),
        ("insight_summary", "channel_device_counts"),
        ("funnel_record_quarantine", "quarantine"),
        ("funnel_visitor_dedup", "silver_funnel_dedup"),
        ("partner_event_reconciliation", "one_sided_steps"),
        ("visitor_history_scd2", "visitor_history"),
        ("web_events_dedup", "web_events_dedup"),
        ("visitor_sessions", "visitor_sessions"),
        ("robot_traffic_report", "robot_traffic"),
        ("conversion_propensity_model", "propensity/model_info"),
    ],
)
def test_every_storing_job_has_one_current_table(spark, sf0001, store_dir, job, table):
    store = LayerStore(spark, f"{store_dir}/{job}")
    runs = []
    for _ in range(2):
        getattr(jobs, job)(spark, sf0001)
        runs.append(store.latest_run())
        assert spark.read.text(store.path(table, runs[-1])).count() > 0
    assert runs[0] < runs[1]


def test_failed_run_is_not_published(spark, store_dir):
    with published_run(spark, "job") as run:
        run.write("t", spark.range(3))
    with pytest.raises(ZeroDivisionError), published_run(spark, "job") as failed:
        failed.write("t", spark.range(9))
        raise ZeroDivisionError
    assert run.latest_run() == run.run_id != failed.run_id
    assert run.read_current("t").count() == 3


def test_append_job_goes_on_where_it_stopped(spark, sf0001, store_dir):
    first = bronze_incremental_append_job(spark, sf0001).collect()
    assert sorted(map(str, bronze_incremental_append_job(spark, sf0001).collect())) == sorted(map(str, first))


def test_storage_errors_are_not_an_empty_table(spark):
    assert not BatchTable(spark, tempfile.mkdtemp() + "/none").exists()
    with pytest.raises(Exception) as e:
        BatchTable(spark, "nosuchstore://bucket/table").exists()
    assert not isinstance(e.value, AnalysisException) or e.value.getCondition() != "PATH_NOT_FOUND"


def test_odd_text(spark):
    df = spark.createDataFrame([("\tDirect \n", "EVT12"), (" \t", "EVT"), (None, None)], "t string, e string")
    assert [tuple(r) for r in df.select(trimmed_or_null("t"), record_number("e").cast("int")).collect()] == [("Direct", 12), (None, None), (None, None)]


def test_forecast_keeps_visitors_without_channel_and_early_payers(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    # Ten visitors land on day 0 and ten on day 60; of the first ten one pays two days later and one a day before.
    rows = [(None, day(0), day(2), True), (None, day(0), day(-1), True)] + [(None, day(0), None, False)] * 8
    rows += [(None, day(60), None, False)] * 10
    df = spark.createDataFrame(rows, "channel string, landing_date date, paid_date date, converted_paid boolean")
    got = {r["forecast_date"]: r for r in paid_conversion_forecast(df, horizon_days=7, recent_days=10).collect()}
    assert {r["channel"] for r in got.values()} == {None}
    assert got[day(62)]["from_landed_visitors"] == pytest.approx(1.0)  # 10 landed, a tenth pays after two days
    assert got[day(61)]["from_future_landings"] == pytest.approx(0.1)  # one a day will land, a tenth pays a day before


def test_experiment_results_by_hand(spark):
    rows = [(f"v{i}", "t ", " Control", "yes" if i < 2 else "0") for i in range(8)]
    rows += [(f"w{i}", "t", "treatment", "TRUE" if i < 2 else "f") for i in range(4)]
    rows += [rows[0], ("both", "t", "control", "1"), ("both", "t", "treatment", "1"), ("none", "t", None, "1")]
    raw = spark.createDataFrame(rows, "visitor_id string, test_name string, variant string, converted string")
    (r,) = ab.ab_test_results(ab.clean_enrolments(raw)).collect()
    # 2 of 8 against 2 of 4; the visitor in both arms, the repeated row and the row without an arm do not count.
    assert {8, 4, 25.0, 50.0, 100.0} <= set(r.asDict().values())


def test_retention_by_hand(spark):
    at = lambda day: dt.datetime(2025, 1, 1, 12) + dt.timedelta(day)
    events = [("a", "Payment", 0), ("a", "cancel", 30), ("b", "payment", 5), ("b", "cancel", 4), ("b", "cancel", 36), ("b", "payment", 40)]
    events += [("c", "payment", 9), ("d", "cancel", 3), (None, "payment", 2), ("e", "payment", 31), ("e", "cancel", 31), ("f", "landing", 75)]
    rows = [(i, v, kind, at(day), at(day)) for i, (v, kind, day) in enumerate(events)]
    rows.append((*rows[0][:4], at(1)))  # delivered again
    schema = "event_id long, visitor_id string, event_type string, event_ts timestamp, received_ts timestamp"
    got = {r["cohort_month"].month: tuple(r)[1:] for r in paid_retention_by_cohort(spark.createDataFrame(rows, schema)).collect()}
    # January: a cancels on day 30, b on day 31, c never; day 69 is seen, day 99 is not. February: e leaves on the paid day.
    assert got == {1: (3, 66.67, 33.33, None), 2: (1, 0.0, None, None)}
