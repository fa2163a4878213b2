import pytest
from pyspark.sql import functions as F

from ridelake.operators.clustering import clustered, interleaved_order
from ridelake.plans import layout

SMALL_FILES = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def many_tasks(spark):
    before = {key: spark.conf.get(key) for key in SMALL_FILES}
    for key, value in SMALL_FILES.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def trips(spark, rows=40_000):
    numbers = spark.range(rows)
    return numbers.select(F.lit("2024-01-01").cast("date").alias("day"), F.pmod(F.xxhash64("id"), F.lit(260)).cast("int").alias("pickup"),
                          F.concat(F.lit("zone "), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(260))).alias("dropoff"), "id")


def test_a_filter_on_either_column_skips_most_files_of_a_date(spark, scratch_dir, many_tasks):
    given = trips(spark).withColumn("dropoff", F.regexp_replace("dropoff", "zone ", ""))
    layout.write_by_date(given, f"{scratch_dir}/trips", "day", cluster_by=["pickup", "dropoff"])
    stored = spark.read.parquet(f"{scratch_dir}/trips")
    assert stored.select(*given.columns).exceptAll(given).isEmpty() and stored.count() == given.count()
    files = stored.groupBy("_metadata.file_path").agg(*[f(c).alias(f"{n}_{c}") for c in ("pickup", "dropoff")
                                                        for n, f in (("least", F.min), ("most", F.max))]).collect()
    assert len(files) > 40
    for column, values in (("pickup", range(0, 260, 20)), ("dropoff", map(str, range(0, 260, 20)))):
        for value in values:
            read = sum(f[f"least_{column}"] <= value <= f[f"most_{column}"] for f in files)
            assert read <= len(files) * 0.35, (column, value, read)


def test_one_frequent_value_is_split_over_tasks(spark, many_tasks):
    rows = spark.range(20_000).select(F.lit(1).alias("day"), F.lit(None).cast("int").alias("vendor"), "id")
    sizes = clustered(rows, "day", ["vendor"]).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 40 and max(r["count"] for r in sizes) < 2_000


def test_order_of_any_type(spark):
    rows = spark.createDataFrame([(None, None, None, None), (True, "", 0.5, "2024-01-01"), (False, "\u00e9t\u00e9", float("nan"), "2023-01-01"),
                                  (True, "a long text", -1.0, None)], "a boolean, b string, c double, d string"
                                 ).withColumn("d", F.col("d").cast("timestamp_ntz"))
    found = rows.select(interleaved_order(rows, ["a", "b", "c", "d"]).alias("o"), "a").collect()
    assert all(r.o is not None for r in found) and min(r.o for r in found) == found[0].o == 0
    nothing = rows.limit(0)
    assert nothing.select(interleaved_order(nothing, ["a", "b"])).isEmpty()
    with pytest.raises(ValueError, match="one to four"):
        interleaved_order(rows, ["a", "b", "c", "d", "a"])
