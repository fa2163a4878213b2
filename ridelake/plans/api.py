"""API ingest: trip records and book search results from captured pages, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.tables import newer_than_target
from ridelake.session import configure, run_dir
from ridelake.sources.api import book_docs, ride_records
from ridelake.sources.tables import read_table


def land_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Keep the raw pages once, as fetched, so records can be rebuilt without refetching."""
    pages.write.mode("errorifexists").parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def ingest_ride_records(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Decode the kept pages and replace the records table at ``target``."""
    ride_records(pages).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def books_with_authors(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The books table and its child table of author names with positions."""
    books = docs.select("run_id", "key", "title", "first_publish_year", "number_of_pages_median",
                        "ratings_average", "ratings_count",
                        F.coalesce(F.size("author_name"), F.lit(0)).cast("int").alias("author_count"))
    authors = docs.select("key", F.posexplode("author_name").alias("position", "author_name"))
    return books, authors


def _clean_payment(col: str = "payment_type"):
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def api_date_span(records: DataFrame) -> DataFrame:
    return records.agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_pickup_date_time").alias("last_pickup"),
        F.min("trip_dropoff_date_time").alias("first_dropoff"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"))


def api_payment_share(records: DataFrame) -> DataFrame:
    """Trips and share per trimmed payment text, case kept; missing text is ''."""
    total = records.agg(F.count(F.lit(1))).scalar()
    per_type = (records.groupBy(F.coalesce(_clean_payment(), F.lit("")).alias("payment_type"))
                .agg(F.count(F.lit(1)).alias("trips")))
    return (per_type.select("payment_type", "trips",
                            (F.lit(100.0) * F.col("trips") / total).cast("double").alias("pct"))
            .orderBy(F.col("trips").desc(), F.col("payment_type").asc()))


def api_credit_share(records: DataFrame) -> DataFrame:
    is_credit = F.lower(_clean_payment()) == "credit"
    counted = records.agg(F.count_if(is_credit).alias("credit_trips"), F.count(F.lit(1)).alias("_all"))
    return counted.select(
        "credit_trips",
        F.when(F.col("_all") > 0, F.lit(100.0) * F.col("credit_trips") / F.col("_all")).alias("credit_pct"))


def api_tip_summary(records: DataFrame) -> DataFrame:
    counted = records.agg(
        F.sum(F.coalesce(F.col("tip_amt"), F.lit(0.0))).alias("total_tips"),
        F.count_if(F.col("tip_amt") > 0).alias("tipped_trips"),
        F.count(F.lit(1)).alias("_all"))
    return counted.select(
        "total_tips", "tipped_trips",
        F.when(F.col("_all") > 0, F.lit(100.0) * F.col("tipped_trips") / F.col("_all")).alias("tipped_pct"),
        F.when(F.col("_all") > 0, F.col("total_tips") / F.col("_all")).alias("tips_per_trip"),
        F.when(F.col("tipped_trips") > 0, F.col("total_tips") / F.col("tipped_trips"))
        .alias("tips_per_tipped_trip"))


def append_new_records(spark: SparkSession, target: str, records: DataFrame,
                       column: str = "trip_pickup_date_time") -> DataFrame:
    """Append records strictly newer than the stored maximum of ``column``.

    Without a stored table every record with a set ``column`` is loaded. Records
    with a NULL ``column`` are never appended, so a rerun appends nothing.
    """
    from ridelake.operators.tables import read_partitioned
    stored = read_partitioned(spark, target)
    fresh = newer_than_target(records.filter(F.col(column).isNotNull()), stored, column)
    fresh.write.mode("append").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_records(read_table(configure(spark), data_dir, "api_pages"))


def api_trip_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw pages, then write the trip-records table from them."""
    configure(spark)
    folder = run_dir(spark, "api_trip_ingest")
    pages = land_pages(read_table(spark, data_dir, "api_pages"), f"{folder}/raw_pages")
    return ingest_ride_records(spark, pages, f"{folder}/ride_records")


def book_search_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books table and its author child table; return the books."""
    configure(spark)
    folder = run_dir(spark, "book_search_ingest")
    books, authors = books_with_authors(book_docs(read_table(spark, data_dir, "api_pages")))
    authors.write.parquet(f"{folder}/book_authors")
    books.write.parquet(f"{folder}/books")
    return spark.read.parquet(f"{folder}/books")


def api_date_span_job(spark, data_dir):
    return api_date_span(_records(spark, data_dir))


def api_payment_share_job(spark, data_dir):
    return api_payment_share(_records(spark, data_dir))


def api_credit_share_job(spark, data_dir):
    return api_credit_share(_records(spark, data_dir))


def api_tip_summary_job(spark, data_dir):
    return api_tip_summary(_records(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the results
# ---------------------------------------------------------------------------

API_TRIP_INGEST_SQL = """
WITH ok AS (SELECT * FROM api_pages WHERE resource = 'rides' AND http_status = 200),
stops AS (SELECT run_id, min(CASE WHEN json_array_length(body) = 0 THEN page_no END) AS stop
          FROM ok WHERE json_valid(body) GROUP BY run_id),
kept AS (SELECT ok.* FROM ok JOIN stops USING (run_id) WHERE stop IS NULL OR page_no < stop),
recs AS (SELECT run_id, page_no, unnest(from_json(body, '[{"vendor_name":"VARCHAR","Trip_Pickup_DateTime":"VARCHAR",
  "Trip_Dropoff_DateTime":"VARCHAR","Passenger_Count":"BIGINT","Trip_Distance":"DOUBLE","Start_Lon":"DOUBLE",
  "Start_Lat":"DOUBLE","Rate_Code":"VARCHAR","Payment_Type":"VARCHAR","Fare_Amt":"DOUBLE","surcharge":"DOUBLE",
  "mta_tax":"DOUBLE","Tip_Amt":"DOUBLE","Tolls_Amt":"DOUBLE","Total_Amt":"DOUBLE"}]')) AS r FROM kept)
SELECT run_id, page_no, r.vendor_name,
       try_strptime(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       try_strptime(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       r.Passenger_Count AS passenger_count, r.Trip_Distance AS trip_distance, r.Start_Lon AS start_lon,
       r.Start_Lat AS start_lat, r.Rate_Code AS rate_code, r.Payment_Type AS payment_type, r.Fare_Amt AS fare_amt,
       r.surcharge, r.mta_tax, r.Tip_Amt AS tip_amt, r.Tolls_Amt AS tolls_amt, r.Total_Amt AS total_amt
FROM recs
"""


def _over_records(final: str) -> str:
    return "WITH api_records AS (" + API_TRIP_INGEST_SQL + ")\n" + final


API_DATE_SPAN_SQL = _over_records("""
SELECT CAST(count(*) AS BIGINT) AS trips, min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup,
       min(trip_dropoff_date_time) AS first_dropoff, max(trip_dropoff_date_time) AS last_dropoff FROM api_records
""")

API_PAYMENT_SHARE_SQL = _over_records("""
SELECT coalesce(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g'), '') AS payment_type, CAST(count(*) AS BIGINT) AS trips,
       100.0 * count(*) / (SELECT count(*) FROM api_records) AS pct
FROM api_records GROUP BY 1 ORDER BY trips DESC, payment_type ASC
""")

API_CREDIT_SHARE_SQL = _over_records("""
SELECT CAST(count(*) FILTER (WHERE lower(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) = 'credit') AS BIGINT) AS credit_trips,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lower(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) = 'credit') / count(*) END AS credit_pct
FROM api_records
""")

API_TIP_SUMMARY_SQL = _over_records("""
SELECT sum(coalesce(tip_amt, 0.0)) AS total_tips, CAST(count(*) FILTER (WHERE tip_amt > 0) AS BIGINT) AS tipped_trips,
       100.0 * count(*) FILTER (WHERE tip_amt > 0) / count(*) AS tipped_pct,
       sum(coalesce(tip_amt, 0.0)) / count(*) AS tips_per_trip,
       sum(coalesce(tip_amt, 0.0)) / nullif(count(*) FILTER (WHERE tip_amt > 0), 0) AS tips_per_tipped_trip
FROM api_records
""")

BOOK_SEARCH_INGEST_SQL = """
WITH b AS (SELECT run_id, unnest(from_json(body, '{"docs":[{"key":"VARCHAR","title":"VARCHAR","author_name":["VARCHAR"],
  "first_publish_year":"BIGINT","number_of_pages_median":"BIGINT","ratings_average":"DOUBLE","ratings_count":"BIGINT"}]}').docs) AS d
  FROM api_pages WHERE resource = 'books' AND http_status = 200)
SELECT run_id, d.key, d.title, d.first_publish_year, d.number_of_pages_median, d.ratings_average, d.ratings_count,
       CAST(coalesce(len(d.author_name), 0) AS INTEGER) AS author_count FROM b
"""
