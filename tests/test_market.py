import pytest
from pyspark.sql import functions as F

from ridelake.plans import market
from tests.compare import assert_same_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_shares_match_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_same_rows(market.zone_market_share_job(spark, folder), market.ZONE_MARKET_SHARE_SQL, folder)


def test_zones_with_one_name_are_one_market(spark):
    counts = spark.createDataFrame([(1, "2024-01-01", "FHV", 1), (2, "2024-01-01", "Green", 2), (2, "2024-01-01", "FHV", 1),
                                    (9, "2024-01-01", "FHV", 3), (None, "2024-01-01", "FHV", 1)],
                                   "location_id int, pickup_month string, service_type string, trips long")
    zones = spark.createDataFrame([(1, "Pier"), (2, "Pier"), (3, "Dock")], "location_id long, zone string")
    found = market.zone_market_share(counts.withColumn("pickup_month", F.to_date("pickup_month")), zones)
    assert {(r.pickup_zone, r.service_type): (r.trips, r.share) for r in found.collect()} == {
        ("Pier", "FHV"): (2, 0.5), ("Pier", "Green"): (2, 0.5), ("Unknown Zone", "FHV"): (4, 1.0)}
