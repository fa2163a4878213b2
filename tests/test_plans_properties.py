"""Plan shape and property checks."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.operators.relational import keep_first, nulls_last_order
from ridelake.operators.tables import merge_upsert
from ridelake.plans import models, reports
from ridelake.streaming.windows import chunked_session_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_broadcasts_lookups_and_limits_before_shuffle(spark, sf001):
    plan = _plan(models.monthly_zone_revenue_job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    df = reports.pickup_zone_revenue_day_job(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in formatted
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:int,total_amount:double>" in formatted


@pytest.mark.parametrize("job", [models.trips_clean_job, reports.least_frequent_zones_job])
def test_no_python_in_plans(spark, sf001, job):
    assert "EvalPython" not in _plan(job(spark, sf001))


def test_base_labels_run_python_once_per_base(spark, sf001):
    # A plan lists an operator above those it reads from: the trips are counted first.
    plan = _plan(reports.dispatch_base_labels_job(spark, sf001))
    assert 0 <= plan.index("ArrowEvalPython") < plan.index("HashAggregate")


rows = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.integers(0, 3))), min_size=0, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_keep_first_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k int, a int, b int")
    got = sorted(tuple(r) for r in keep_first(df, ["k"], nulls_last_order(["a", "b"])).collect())
    want = {}
    for k, a, b in data:
        key = ((a is None, a or 0), (b is None, b or 0))
        if k not in want or key < want[k][0]:
            want[k] = (key, (k, a, b))
    assert got == sorted(v for _, v in want.values())
    again = keep_first(keep_first(df, ["k"], nulls_last_order(["a", "b"])), ["k"], nulls_last_order(["a", "b"]))
    assert sorted(tuple(r) for r in again.collect()) == got


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 9), max_size=6),
       updates=st.dictionaries(st.one_of(st.none(), st.integers(0, 6)), st.integers(10, 19), max_size=6))
def test_upsert_matches_brute_force_and_is_idempotent(spark, target, updates):
    t = spark.createDataFrame(list(target.items()), "k int, v int")
    u = spark.createDataFrame(list(updates.items()), "k int, v int")
    want = sorted({**target, **updates}.items(), key=lambda kv: (kv[0] is None, kv[0] or 0))
    once = merge_upsert(t, u, ["k"])
    twice = merge_upsert(once, u, ["k"])
    for df in (once, twice):
        assert sorted((tuple(r) for r in df.collect()), key=lambda kv: (kv[0] is None, kv[0] or 0)) == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets=st.lists(st.tuples(st.integers(0, 400), st.integers(1, 2)), min_size=1, max_size=40))
def test_chunked_sessions_match_brute_force(spark, offsets):
    # Made-up event times, in minutes after a base time, for two zones.
    base = dt.datetime(2024, 10, 1)
    events = [(base + dt.timedelta(minutes=m), z) for m, z in offsets]
    df = spark.createDataFrame(events, "event_time timestamp, PULocationID int")
    got = sorted((r.PULocationID, r.session_start, r.session_end, r.num_trips)
                 for r in chunked_session_counts(df, chunk="1 hour").collect())
    want = []
    for zone in {z for _, z in events}:
        times = sorted(t for t, z in events if z == zone)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > dt.timedelta(minutes=5):
                want.append((zone, start, last + dt.timedelta(minutes=5), n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((zone, start, last + dt.timedelta(minutes=5), n))
    assert got == sorted(want)
