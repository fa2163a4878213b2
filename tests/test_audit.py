import json

import pytest

from ridelake.operators.quality import QualityCheckFailed
from ridelake.plans import audit, build, hvfhv
from ridelake.sources.messages import GREEN_TRIPS, RIDES, TOPIC_FIELDS
from ridelake.sources.tables import read_table
from ridelake.streaming import jobs
from tests.compare import assert_same_rows

CASES = [
    (audit.fact_late_rows_job, audit.FACT_LATE_ROWS_SQL),
    (audit.trip_duplicate_audit_job, audit.TRIP_DUPLICATE_AUDIT_SQL),
    (build.borough_flow_sql_job, build.BOROUGH_FLOW_SQL),
    (hvfhv.hvfhv_medallion_build_job, hvfhv.HVFHV_MEDALLION_BUILD_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_report_refuses_unknown_names(spark, sf0001):
    build.borough_flow_sql_job(spark, sf0001)
    for text in ("SELECT nothing FROM fct_trips", "SELECT 1 FROM no_such_table"):
        with pytest.raises(Exception, match="UNRESOLVED_COLUMN|TABLE_OR_VIEW_NOT_FOUND"):
            build.report_over(spark, text, "borough_flow")
    pattern = "SELECT count(*) AS n FROM fct_trips WHERE trip_id RLIKE '^[0-9a-f]{32}$'"
    assert build.report_over(spark, pattern, "borough_flow").first().n == spark.table("borough_flow.fct_trips").count()


def test_layers_stop_without_pickup_time(spark, sf0001):
    raw = read_table(spark, sf0001, "hvfhv_trips")
    broken = raw.withColumn("pickup_datetime", raw["pickup_datetime"].substr(1, 0).try_cast("timestamp_ntz"))
    spark.sql("CREATE NAMESPACE IF NOT EXISTS broken_layers")
    with pytest.raises(QualityCheckFailed):
        hvfhv.build_layers(broken, read_table(spark, sf0001, "taxi_zones"), "broken_layers", "2024-01")
    assert not spark.catalog.tableExists("broken_layers.silver_trips")


def strict(value, topic):
    """The same rule in plain Python."""
    try:
        found = json.loads(value)
    except ValueError:
        return "not_object", None
    if not isinstance(found, dict):
        return "not_object", None
    missing, unknown = set(TOPIC_FIELDS[topic]) - set(found), set(found) - set(TOPIC_FIELDS[topic])
    if missing:
        return "missing_field", ",".join(sorted(missing))
    return ("unknown_field", ",".join(sorted(unknown))) if unknown else None


def test_refused_messages_and_restart(spark, sf001):
    messages = read_table(spark, sf001, "ride_messages").collect()
    expected = {m.msg_id: (m.topic, *strict(m.msg_value, m.topic), m.msg_value) for m in messages
                if strict(m.msg_value, m.topic)}
    source = jobs.captured_topic(sf001, f"{RIDES},{GREEN_TRIPS}")
    target = jobs.StreamTarget.new(spark, "rejects_test")
    for _ in range(2):
        rows = jobs.run_message_rejects(spark, source, target).collect()
        assert len(rows) == len(expected)
        assert {r.msg_id: tuple(r)[1:] for r in rows} == expected
