import glob
import os

import pytest
from pyspark.sql import functions as F

from ridelake.plans import batch, layout
from tests.compare import assert_same_rows

CASES = [
    ("green_yellow_common_union", batch.green_yellow_common_union_job, batch.GREEN_YELLOW_COMMON_UNION_SQL),
    ("batch_revenue_report", batch.batch_revenue_report_job, batch.BATCH_REVENUE_REPORT_SQL),
    ("fhv_staging_build", batch.fhv_staging_build_job, batch.FHV_STAGING_BUILD_SQL),
    ("hvfhv_repartition_write", batch.hvfhv_repartition_write_job, batch.HVFHV_REPARTITION_WRITE_SQL),
    ("bronze_trip_ingest", batch.bronze_trip_ingest_job, batch.BRONZE_TRIP_INGEST_SQL),
    ("fare_by_pickup_zip", batch.fare_by_pickup_zip_job, batch.FARE_BY_PICKUP_ZIP_SQL),
    ("parquet_write_modes", batch.parquet_write_modes_job, batch.PARQUET_WRITE_MODES_SQL),
    ("trips_partitioned_by_day", layout.trips_partitioned_by_day_job, layout.TRIPS_PARTITIONED_BY_DAY_SQL),
    ("trips_partitioned_clustered", layout.trips_partitioned_clustered_job, layout.TRIPS_PARTITIONED_CLUSTERED_SQL),
    ("warehouse_tables_setup", layout.warehouse_tables_setup_job, layout.WAREHOUSE_TABLES_SETUP_SQL),
    ("vendors_in_date_range", layout.vendors_in_date_range_job, layout.VENDORS_IN_DATE_RANGE_SQL),
    ("monthly_backfill", layout.monthly_backfill_job, layout.MONTHLY_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_exact_file_count_and_size_report(spark, sf001, scratch_dir):
    df = spark.read.parquet(os.path.join(sf001, "hvfhv_trips.parquet"))
    out = os.path.join(scratch_dir, "hv")
    layout.write_n_files(df, out, 24)
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert len(files) == 24
    report = layout.file_size_report(spark, out).collect()[0]
    assert report.files == 24
    assert report.mean_bytes == pytest.approx(sum(os.path.getsize(f) for f in files) / 24)


def test_date_filter_prunes_partitions(spark, sf001, scratch_dir):
    df = layout.with_date(spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet")),
                          "tpep_pickup_datetime", "pickup_date")
    path = os.path.join(scratch_dir, "by_day")
    layout.write_by_date(df, path, "pickup_date")
    folders = glob.glob(os.path.join(path, "pickup_date=*"))
    assert len(folders) == df.select("pickup_date").distinct().count()
    read = layout.read_date_range(spark, path, "pickup_date", "2024-06-01", "2024-06-30")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2024-06-01" in plan
    files = {r[0] for r in read.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("pickup_date=2024-06-" in f for f in files)


def test_clustered_files_are_sorted_by_vendor(spark, sf001, scratch_dir):
    df = layout.with_date(spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet")),
                          "tpep_dropoff_datetime", "dropoff_date")
    path = os.path.join(scratch_dir, "clustered")
    layout.write_by_date(df, path, "dropoff_date", cluster_by=["VendorID"])
    for f in glob.glob(os.path.join(path, "dropoff_date=2024-03-0*", "*.parquet"))[:5]:
        vendors = [r[0] for r in spark.read.parquet(f).select("VendorID").collect()]
        key = [(-1 if v is None else v) for v in vendors]
        assert key == sorted(key)


def test_write_modes_refuse_then_append(spark, sf001):
    back = batch.parquet_write_modes_job(spark, sf001)
    source = spark.read.parquet(os.path.join(sf001, "sample_trips.parquet"))
    assert back.count() == 2 * source.count()


def test_batch_report_refuses_existing_output(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    g, y = (os.path.join(sf001, f"{s}_trips.parquet") for s in ("green", "yellow"))
    batch.write_batch_revenue_report(spark, g, y, out)
    assert len(glob.glob(os.path.join(out, "*.parquet"))) == 1
    with pytest.raises(Exception):
        batch.write_batch_revenue_report(spark, g, y, out)
    batch.write_batch_revenue_report(spark, g, y, out, overwrite=True)


def test_backfill_leaves_other_months(spark, sf001, scratch_dir):
    green = spark.read.parquet(os.path.join(sf001, "green_trips.parquet"))
    target = os.path.join(scratch_dir, "months")
    layout.backfill_months(spark, {"green": (green, "lpep_pickup_datetime")}, target, "2023-01", "2023-03")
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(target, "*", "*", "month=1", "*.parquet"))}
    layout.backfill_months(spark, {"green": (green, "lpep_pickup_datetime")}, target, "2023-02", "2023-03")
    after = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(target, "*", "*", "month=1", "*.parquet"))}
    assert before == after and before
    months = {r.month for r in spark.read.parquet(target).select("month").distinct().collect()}
    assert months == {1, 2, 3}


def test_catalog_table_lists_only_matching_dates(spark, sf001):
    out = layout.trips_partitioned_by_day_job(spark, sf001)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    files = {r[0] for r in out.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("pickup_date=2024-06-" in f for f in files)
