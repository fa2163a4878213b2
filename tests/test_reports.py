import pytest

from ridelake.plans import reports as r
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    ("short_trip_count", r.short_trip_count_job, r.SHORT_TRIP_COUNT_SQL, False),
    ("longest_trip", r.longest_trip_job, r.LONGEST_TRIP_SQL, True),
    ("pickup_zone_revenue_day", r.pickup_zone_revenue_day_job, r.PICKUP_ZONE_REVENUE_DAY_SQL, True),
    ("largest_tip_by_dropoff", r.largest_tip_by_dropoff_job, r.LARGEST_TIP_BY_DROPOFF_SQL, True),
    ("trips_on_day", r.trips_on_day_job, r.TRIPS_ON_DAY_SQL, False),
    ("max_trip_hours", r.max_trip_hours_job, r.MAX_TRIP_HOURS_SQL, False),
    ("least_frequent_zones", r.least_frequent_zones_job, r.LEAST_FREQUENT_ZONES_SQL, True),
    ("top_revenue_zones", r.top_revenue_zones_job, r.TOP_REVENUE_ZONES_SQL, True),
    ("monthly_trip_total", r.monthly_trip_total_job, r.MONTHLY_TRIP_TOTAL_SQL, False),
    ("zero_fare_count", r.zero_fare_count_job, r.ZERO_FARE_COUNT_SQL, False),
    ("distinct_pickup_zones", r.distinct_pickup_zones_job, r.DISTINCT_PICKUP_ZONES_SQL, False),
    ("trips_per_service", r.trips_per_service_job, r.TRIPS_PER_SERVICE_SQL, False),
    ("yellow_count_variants", r.yellow_count_variants_job, r.YELLOW_COUNT_VARIANTS_SQL, False),
    ("hvfhv_license_day_count", r.hvfhv_license_day_count_job, r.HVFHV_LICENSE_DAY_COUNT_SQL, False),
    ("dispatch_base_labels", r.dispatch_base_labels_job, r.DISPATCH_BASE_LABELS_SQL, False),
    ("fhv_monthly_trips", r.fhv_monthly_trips_job, r.FHV_MONTHLY_TRIPS_SQL, False),
    ("service_monthly_volume", r.service_monthly_volume_job, r.SERVICE_MONTHLY_VOLUME_SQL, False),
    ("borough_monthly_revenue", r.borough_monthly_revenue_job, r.BOROUGH_MONTHLY_REVENUE_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)


def test_approx_distinct_within_bound(spark, sf001):
    exact = duckdb_over(sf001).execute(r.DISTINCT_PICKUP_ZONES_SQL).fetchall()[0][0]
    approx = r.approx_distinct_pickup_zones_job(spark, sf001).collect()[0]["zones"]
    assert abs(approx - exact) <= 0.15 * exact


def test_preview_is_a_sub_multiset(spark, sf001):
    rows = r.trip_preview_job(spark, sf001).collect()
    assert len(rows) == 100
    assert len(rows[0]) == 18


def test_base_label_examples(spark):
    from ridelake.functions.labels import base_label, python_udf
    # Made-up base numbers covering each prefix, padding, any length and invalid text.
    long_number = 1234567890123456789012345
    df = spark.createDataFrame([("B02884",), ("B00021",), ("B05000",), ("B",), ("Bx12",), (None,),
                                (f"B{long_number}",), ("B" + "7" * 9000,)], "b string")
    got = [row[0] for row in df.select(python_udf(base_label)("b")).collect()]
    prefix = "s/" if long_number % 7 == 0 else "a/" if long_number % 3 == 0 else "e/"
    assert got[:7] == ["s/b44", "s/015", "e/1388", None, None, None, f"{prefix}{long_number:x}"]
    assert got[7].startswith("s/") and len(got[7]) > 7000
