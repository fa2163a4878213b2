import datetime as dt

import pytest
from pyspark.sql import functions as F
from ridelake.plans import build
from ridelake.plans import quality as qp
from tests.compare import assert_same_rows

CASES = [
    ("zone_relationship_check", qp.zone_relationship_check_job, qp.ZONE_RELATIONSHIP_CHECK_SQL, False),
    ("trip_id_unique_check", qp.trip_id_unique_check_job, qp.TRIP_ID_UNIQUE_CHECK_SQL, False),
    ("mart_grain_check", qp.mart_grain_check_job, qp.MART_GRAIN_CHECK_SQL, False),
    ("accepted_service_check", qp.accepted_service_check_job, qp.ACCEPTED_SERVICE_CHECK_SQL, False),
    ("staged_not_null_check", qp.staged_not_null_check_job, qp.STAGED_NOT_NULL_CHECK_SQL, False),
    ("source_freshness", qp.source_freshness_job, qp.SOURCE_FRESHNESS_SQL, False),
    ("trip_expectations", qp.trip_expectations_job, qp.TRIP_EXPECTATIONS_SQL, False),
    ("copy_count_reconcile", qp.copy_count_reconcile_job, qp.COPY_COUNT_RECONCILE_SQL, False),
    ("trip_quality_suite", build.trip_quality_suite_job, build.TRIP_QUALITY_SUITE_SQL, True),
    ("trip_model_build", build.trip_model_build_job, build.TRIP_MODEL_BUILD_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_check_on_odd_rows(spark, odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)


def test_each_check_kind_catches_a_planted_fault(spark):
    from ridelake.operators import quality as q
    # Made-up rows: one NULL, one repeated key, one unlisted service, one orphan id.
    df = spark.createDataFrame([(1, "Green", 1), (1, "Taxi", 2), (None, "Yellow", 99)],
                               "k int, service string, zone int")
    parents = spark.createDataFrame([(1,), (2,)], "location_id int")
    report = q.check_report([
        q.not_null("t", df, "k"), q.unique("t", df, "k"),
        q.accepted_values("t", df, "service", ["Green", "Yellow"]),
        q.relationships("t", df, "zone", parents, "location_id"),
    ]).collect()
    assert [r["failing_rows"] for r in report] == [1, 1, 1, 1]


def test_expectation_fail_rule_stops_before_output(spark):
    # Made-up rows: the second breaks the fail rule.
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,)], "fare double")
    rules = [qp.Expectation("non_negative", F.col("fare") >= 0, "fail")]
    with pytest.raises(qp.ExpectationFailed):
        qp.apply_expectations(df, rules)
    rules = [qp.Expectation("non_negative", F.col("fare") >= 0, "drop")]
    passing, counts = qp.apply_expectations(df, rules)
    assert counts == {"non_negative": 2}
    assert [r.fare for r in passing.collect()] == [1.0]


def test_freshness_grades(spark):
    # Made-up newest pickups 10 h, 30 h and 100 h before "now".
    now = dt.datetime(2025, 1, 2, 12)
    def src(hours):
        return (spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "ts timestamp_ntz"), "ts")
    rows = qp.source_freshness({"a": src(10), "b": src(30), "c": src(100)}, now).collect()
    assert [r.status for r in rows] == ["pass", "warn", "error"]
