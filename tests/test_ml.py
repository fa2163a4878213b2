import numpy as np

from ridelake.plans import ml
from tests.compare import duckdb_over

TRAIN_SQL = """
SELECT passenger_count, trip_distance, fare_amount, tip_amount FROM yellow_trips
WHERE payment_type = 1 AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'
  AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL
"""


def test_predictions_match_exact_least_squares(spark, sf001):
    out = ml.tip_regression_job(spark, sf001).collect()
    train = np.array(duckdb_over(sf001).execute(TRAIN_SQL).fetchall(), dtype=float)
    x = np.column_stack([np.ones(len(train)), train[:, :3]])
    coef, *_ = np.linalg.lstsq(x, train[:, 3], rcond=None)
    feats = np.array([[1.0, r.passenger_count, r.trip_distance, r.fare_amount] for r in out])
    exact = feats @ coef
    got = np.array([r.predicted_tip for r in out])
    assert len(out) > 0
    assert np.all(np.abs(got - exact) <= np.maximum(1e-4, 1e-4 * np.abs(exact)))


def test_every_trip_of_the_year_gets_a_prediction(spark, odd):
    # The trips of this table often lack a tip.
    where = TRAIN_SQL.replace("2024-", "2025-").replace("2023-", "2024-").replace(" AND tip_amount IS NOT NULL", "")
    expected = duckdb_over(odd).execute(f"SELECT count(*) FROM ({where})").fetchall()[0][0]
    assert ml.tip_regression_job(spark, odd).count() == expected > 8_900
