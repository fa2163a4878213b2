from pyspark.sql import functions as F

from ridelake.plans import routes
from tests.compare import duckdb_over


def test_estimates_are_close_to_the_exact_numbers(spark, sf001):
    exact = dict(duckdb_over(sf001).execute(routes.EXACT_ACTIVE_ROUTES_SQL).fetchall())
    found = {r.pickup_date: r.routes for r in routes.active_routes_job(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= max(2, 0.05 * n) for d, n in exact.items())


def test_new_trips_change_their_own_day(spark, scratch_dir):
    def trips(rows):
        return spark.createDataFrame(rows, "d string, route long").select(F.to_date("d").alias("pickup_date"), "route")

    folder = f"{scratch_dir}/days"
    routes.store_day_sketches(trips([("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-02", 2), ("2024-03-01", 9)]), folder)
    routes.store_day_sketches(trips([("2024-01-02", 3), ("2024-01-02", 2), ("2024-02-20", 5)]), folder)
    found = {str(r.pickup_date): r.routes for r in routes.active_routes(spark.read.parquet(folder)).collect()}
    assert found == {"2024-01-01": 2, "2024-01-02": 3, "2024-02-20": 1, "2024-03-01": 2}
    assert routes.routes_between(spark.read.parquet(folder), "2024-01-02", "2024-02-28").first().routes == 3
    assert routes.routes_between(spark.read.parquet(folder), "2025-01-02", "2025-02-28").first().routes == 0
