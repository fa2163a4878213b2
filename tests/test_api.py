import pytest

from ridelake.plans import api
from tests.compare import assert_same_rows

CASES = [
    ("api_trip_ingest", api.api_trip_ingest_job, api.API_TRIP_INGEST_SQL, False),
    ("api_date_span", api.api_date_span_job, api.API_DATE_SPAN_SQL, False),
    ("api_payment_share", api.api_payment_share_job, api.API_PAYMENT_SHARE_SQL, True),
    ("api_credit_share", api.api_credit_share_job, api.API_CREDIT_SHARE_SQL, False),
    ("api_tip_summary", api.api_tip_summary_job, api.API_TIP_SUMMARY_SQL, False),
    ("book_search_ingest", api.book_search_ingest_job, api.BOOK_SEARCH_INGEST_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_api_matches_sql(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_api_on_odd_rows(spark, odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)
