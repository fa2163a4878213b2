import pytest

from ridelake.plans import models
from tests.compare import assert_same_rows

CASES = [
    ("stg_green", models.stg_green_job, models.STG_GREEN_SQL),
    ("stg_yellow", models.stg_yellow_job, models.STG_YELLOW_SQL),
    ("trips_unioned", models.trips_unioned_job, models.TRIPS_UNIONED_SQL),
    ("trips_clean", models.trips_clean_job, models.TRIPS_CLEAN_SQL),
    ("dim_zones", models.dim_zones_job, models.DIM_ZONES_SQL),
    ("dim_vendors", models.dim_vendors_job, models.DIM_VENDORS_SQL),
    ("monthly_zone_revenue", models.monthly_zone_revenue_job, models.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_fact_matches_sql(spark, sf001):
    fact = models.build_fact(spark, sf001)
    assert_same_rows(fact, models.FCT_TRIPS_SQL, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
