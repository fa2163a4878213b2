import datetime as dt

import pytest

from ridelake.plans import nightly
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_upkeep_equals_a_full_build(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(nightly.nightly_revenue_upkeep_job(spark, data_dir), nightly.NIGHTLY_REVENUE_UPKEEP_SQL, data_dir)


def test_corrections_and_late_trips(spark, scratch_dir):
    noon, nights = dt.datetime(2024, 6, 1, 12), [dt.datetime(2024, 6, n, 2) for n in (2, 3, 4)]

    def load(night, *rows):
        trips = [(i, "Green", vendor, pickup, pickup, 7, amount) for i, vendor, pickup, amount in rows]
        nightly.apply_load(spark.createDataFrame(trips, "record_id long, service_type string, VendorID int, "
                           "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, total_amount double"),
                           nights[night], scratch_dir)
        rows = spark.read.parquet(f"{scratch_dir}/revenue").collect()
        return {str(r.pickup_date): (r.trips, r.total_revenue and float(r.total_revenue), nights.index(r.published_at),
                                     nights.index(r.changed_at)) for r in rows}

    day = dt.timedelta(days=1)
    assert load(0, (1, 1, noon, 5.0), (2, 1, noon, None), (3, None, noon, 9.0)) == {"2024-06-01": (1, None, 0, 0)}
    # The same trip sent again unchanged, and a new day.
    assert load(1, (4, 1, noon, None), (5, 1, noon + day, 1.0)) == {"2024-06-01": (1, None, 0, 0), "2024-06-02": (1, 1.0, 1, 1)}
    last = [(6, 1, noon, 2.5), (7, 2, noon, 1.0)]
    assert load(2, *last) == load(2, *last) == {"2024-06-01": (2, 3.5, 0, 2), "2024-06-02": (1, 1.0, 1, 1)}
