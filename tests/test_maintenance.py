import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ridelake.operators.quality import ContractViolation, enforce_contract
from ridelake.operators.tables import RowsOutsideSlice, replace_slice, touched_partitions
from ridelake.plans import batch
from ridelake.plans import models
from ridelake.sources.tables import read_table


def _table(spark, scratch_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns} LOCATION '{scratch_dir}/{ns}.db'")
    # Made-up rows in three months.
    rows = [(2024, 1, 1, 1.0), (2024, 1, 2, 2.0), (2024, 2, 3, 3.0), (2024, 3, 4, 4.0)]
    df = spark.createDataFrame(rows, "year int, month int, id int, tip double")
    df.write.format("parquet").partitionBy("year", "month").saveAsTable(f"{ns}.t")
    return f"{ns}.t", df


def _files(spark, table, part):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()[1]
    location = location[len("file:"):] if location.startswith("file:") else location
    return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(location, part, "*.parquet"))}


def test_replace_slice_touches_only_its_partition(spark, scratch_dir):
    table, df = _table(spark, scratch_dir)
    before = _files(spark, table, "year=2024/month=1")
    new = df.filter("month = 2").withColumn("tip", F.lit(0.0))
    for _ in range(2):
        out = replace_slice(spark, table, new, {"year": 2024, "month": 2}, f"{scratch_dir}/stage")
    assert sorted((r.id, r.tip) for r in out.collect()) == [(1, 1.0), (2, 2.0), (3, 0.0), (4, 4.0)]
    assert _files(spark, table, "year=2024/month=1") == before
    with pytest.raises(RowsOutsideSlice):
        replace_slice(spark, table, df, {"year": 2024, "month": 2}, f"{scratch_dir}/stage")
    out = replace_slice(spark, table, new.limit(0), {"year": 2024, "month": 2}, f"{scratch_dir}/stage")
    assert sorted(r.id for r in out.collect()) == [1, 2, 4]


def test_contract_refuses_reordered_columns(spark, sf001):
    fact = models.build_fact(spark, sf001)
    with pytest.raises(ContractViolation):
        enforce_contract(fact.select(*reversed(fact.columns)), models.FCT_TRIPS_CONTRACT)


def test_bronze_twice_leaves_one_copy(spark, sf001):
    first = batch.bronze_trip_ingest_job(spark, sf001).count()
    second = batch.bronze_trip_ingest_job(spark, sf001).count()
    source = spark.read.parquet(os.path.join(sf001, "sample_trips.parquet")).count()
    assert first == second == source


def test_upsert_reads_only_touched_partitions(spark, scratch_dir):
    from ridelake.operators.tables import touched_partitions
    # Made-up table of ten partitions.
    spark.range(1000).select((F.col("id") % 10).alias("p"), F.col("id").alias("k")) \
        .write.partitionBy("p").parquet(f"{scratch_dir}/t")
    current = spark.read.parquet(f"{scratch_dir}/t")
    updates = spark.createDataFrame([(3, 3), (7, 7)], "p long, k long")
    old = touched_partitions(current, updates, ["p"])
    files = {r[0] for r in old.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("/p=3/" in f or "/p=7/" in f for f in files)
    assert old.count() == 200


def test_upsert_keeps_null_partition_rows(spark, scratch_dir):
    from ridelake.operators.tables import upsert_partitioned
    # Made-up table: one day has no date, and more than two thousand days are touched.
    path = f"{scratch_dir}/days"
    day = F.when(F.col("id") > 0, F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")))
    rows = spark.range(2101).select("id", day.alias("day"), F.lit("old").alias("v"))
    rows = rows.unionByName(spark.createDataFrame([(9999, None, "old")], "id long, day date, v string"))
    upsert_partitioned(spark, path, rows.coalesce(1), ["id"], ["day"], f"{scratch_dir}/staging")
    updates = rows.filter("id < 2101").withColumn("v", F.lit("new"))
    out = upsert_partitioned(spark, path, updates.coalesce(1), ["id"], ["day"], f"{scratch_dir}/staging")
    assert {r.v: r["count"] for r in out.groupBy("v").count().collect()} == {"new": 2101, "old": 1}
    assert [f for f in os.listdir(scratch_dir)] == ["days"]


def test_rewrite_touches_only_changed_partitions(spark, scratch_dir):
    from ridelake.operators.tables import replace_partitions
    # Made-up table of five partitions; one loses all of its rows.
    path = f"{scratch_dir}/parts"
    spark.range(50).select((F.col("id") % 5).alias("p"), "id").write.partitionBy("p").parquet(path)
    stored = spark.read.parquet(path)
    old = stored.filter("p IN (1, 2)")
    new = spark.createDataFrame([(1, 1000)], "p long, id long").select("id", "p")
    untouched = set(os.listdir(f"{path}/p=3"))
    replace_partitions(new, path, ["p"], old)
    left = {r.p: r["count"] for r in spark.read.parquet(path).groupBy("p").count().collect()}
    assert left == {0: 10, 1: 1, 3: 10, 4: 10}
    assert set(os.listdir(f"{path}/p=3")) == untouched


def test_backfill_clears_months_without_rows(spark, scratch_dir):
    from ridelake.plans.layout import backfill_months
    # Made-up trips of three months; a correction later removes those of February.
    trips = spark.createDataFrame([(i, dt.datetime(2024, 1 + i % 3, 5)) for i in range(9)], "id long, pickup timestamp_ntz")
    target = f"{scratch_dir}/months"
    backfill_months(spark, {"green": (trips, "pickup")}, target, "2024-01", "2024-03")
    out = backfill_months(spark, {"green": (trips.filter("month(pickup) <> 2"), "pickup")}, target, "2024-01", "2024-02")
    assert {(r.month, r.rows) for r in out.collect()} == {(1, 3)}
    assert spark.read.parquet(target).count() == 6


def test_missing_column_is_an_error(spark, scratch_dir, sf0001):
    yellow = read_table(spark, sf0001, "yellow_trips")
    yellow.withColumnRenamed("VendorID", "vendor").write.parquet(f"{scratch_dir}/yellow_trips.parquet")
    with pytest.raises(ValueError, match="VendorID"):
        read_table(spark, scratch_dir, "yellow_trips")


def test_rows_of_touched_partitions_are_not_shuffled(spark, scratch_dir):
    rows = spark.range(40).selectExpr("id", "nullif(id % 4, 3) AS part")
    rows.write.partitionBy("part").parquet(f"{scratch_dir}/touched")
    current = spark.read.parquet(f"{scratch_dir}/touched")
    near = touched_partitions(current, rows.filter("part = 1 OR part IS NULL").repartition(3), ["part"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = near.select("*")
        assert "BroadcastHashJoin" in near._jdf.queryExecution().executedPlan().toString()
        assert {r.id for r in near.collect()} == {i for i in range(40) if i % 4 in (1, 3)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
