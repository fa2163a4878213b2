import numpy as np
import pytest

from ridelake.plans import tip_backtest as tb
from ridelake.plans.ml import FEATURES
from ridelake.sources.tables import read_table


def expected(trips):
    """The same errors from plain least squares over all earlier rows."""
    found = {}
    for month in sorted(trips["month"].unique()):
        before, now = trips[trips["month"] < month], trips[trips["month"] == month]
        x, y = before[["intercept", *FEATURES]].to_numpy(), before["tip_amount"].to_numpy()
        if len(before):
            weights = np.linalg.lstsq(x, y, rcond=None)[0]
            error = now[["intercept", *FEATURES]].to_numpy() @ weights - now["tip_amount"].to_numpy()
            found[month] = (len(before), len(now), np.abs(error).mean(), np.sqrt((error ** 2).mean()),
                            np.abs(now["tip_amount"] - y.mean()).mean())
    return found


def test_equals_a_full_fit_for_every_month(spark, sf001):
    want = expected(tb.known_tips(read_table(spark, sf001, "yellow_trips")).toPandas())
    found = {r.month: tuple(r)[1:] for r in tb.tip_model_backtest_job(spark, sf001).collect()}
    assert found.keys() == want.keys()
    for month, figures in want.items():
        assert found[month] == pytest.approx(figures, rel=1e-6)


def test_a_new_month_needs_no_older_trips(spark, sf0001, scratch_dir):
    trips = tb.known_tips(read_table(spark, sf0001, "yellow_trips"))
    whole = {r.month: r for r in tb.add_months(trips, f"{scratch_dir}/whole").collect()}
    tb.add_months(trips.filter("month < DATE'2024-05-01'"), f"{scratch_dir}/steps")
    for _ in range(2):
        added = tb.add_months(trips.filter("month = DATE'2024-05-01'"), f"{scratch_dir}/steps").collect()
        assert len(added) == 1 and tuple(added[0])[1:] == pytest.approx(tuple(whole[added[0].month])[1:])


def test_too_few_rows_give_no_model(spark, scratch_dir):
    rows = [("2023-01-01", 1.0, 1.0, 2.0, 3.0, 1.0), ("2023-02-01", 1.0, 2.0, 2.0, 3.0, 3.0)]
    trips = spark.createDataFrame(rows, "month string, " + ", ".join(f"{c} double" for c in tb.COLUMNS)).withColumn(
        "month", tb.F.to_date("month"))
    first, second = sorted(tb.add_months(trips, scratch_dir).collect())
    assert tuple(first)[1:] == (0, 1, None, None, None) and tuple(second)[1:] == (1, 1, None, None, 2.0)
