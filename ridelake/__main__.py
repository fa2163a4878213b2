"""Run one job from the command line and write its result as Parquet.

    spark-submit -m ridelake monthly_zone_revenue /data/raw /data/out/mart
    python -m ridelake trip_model_build /data/raw /data/out/mart --fail-on-check

The Spark session takes its settings from spark-submit or spark-defaults; jobs that
store tables or checkpoints write below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ridelake.plans import api, audit, batch, build, hvfhv, layout, maintenance, market, ml, models, nightly, quality, reports, routes, tip_backtest
from ridelake.streaming import jobs as streams

JOBS = {
    "stg_green": models.stg_green_job,
    "stg_yellow": models.stg_yellow_job,
    "trips_unioned": models.trips_unioned_job,
    "trips_clean": models.trips_clean_job,
    "dim_zones": models.dim_zones_job,
    "dim_vendors": models.dim_vendors_job,
    "fct_trips": maintenance.fct_trips_job,
    "monthly_zone_revenue": models.monthly_zone_revenue_job,
    "trip_model_build": build.trip_model_build_job,
    "trip_quality_suite": build.trip_quality_suite_job,
    "zone_relationship_check": quality.zone_relationship_check_job,
    "trip_id_unique_check": quality.trip_id_unique_check_job,
    "mart_grain_check": quality.mart_grain_check_job,
    "accepted_service_check": quality.accepted_service_check_job,
    "staged_not_null_check": quality.staged_not_null_check_job,
    "source_freshness": quality.source_freshness_job,
    "trip_expectations": quality.trip_expectations_job,
    "copy_count_reconcile": quality.copy_count_reconcile_job,
    "trip_duplicate_audit": audit.trip_duplicate_audit_job,
    "fact_late_rows": audit.fact_late_rows_job,
    "borough_flow_sql": build.borough_flow_sql_job,
    "hvfhv_medallion_build": hvfhv.hvfhv_medallion_build_job,
    "short_trip_count": reports.short_trip_count_job,
    "longest_trip": reports.longest_trip_job,
    "pickup_zone_revenue_day": reports.pickup_zone_revenue_day_job,
    "largest_tip_by_dropoff": reports.largest_tip_by_dropoff_job,
    "trips_on_day": reports.trips_on_day_job,
    "max_trip_hours": reports.max_trip_hours_job,
    "least_frequent_zones": reports.least_frequent_zones_job,
    "top_revenue_zones": reports.top_revenue_zones_job,
    "monthly_trip_total": reports.monthly_trip_total_job,
    "zero_fare_count": reports.zero_fare_count_job,
    "distinct_pickup_zones": reports.distinct_pickup_zones_job,
    "approx_distinct_pickup_zones": reports.approx_distinct_pickup_zones_job,
    "trips_per_service": reports.trips_per_service_job,
    "trip_preview": reports.trip_preview_job,
    "yellow_count_variants": reports.yellow_count_variants_job,
    "hvfhv_license_day_count": reports.hvfhv_license_day_count_job,
    "dispatch_base_labels": reports.dispatch_base_labels_job,
    "fhv_monthly_trips": reports.fhv_monthly_trips_job,
    "service_monthly_volume": reports.service_monthly_volume_job,
    "borough_monthly_revenue": reports.borough_monthly_revenue_job,
    "api_trip_ingest": api.api_trip_ingest_job,
    "book_search_ingest": api.book_search_ingest_job,
    "api_date_span": api.api_date_span_job,
    "api_payment_share": api.api_payment_share_job,
    "api_credit_share": api.api_credit_share_job,
    "api_tip_summary": api.api_tip_summary_job,
    "active_routes": routes.active_routes_job,
    "tip_model_backtest": tip_backtest.tip_model_backtest_job,
    "yellow_rides_publish": streams.yellow_rides_publish_job,
    "nightly_revenue_upkeep": nightly.nightly_revenue_upkeep_job,
    "zone_market_share": market.zone_market_share_job,
    "tip_regression": ml.tip_regression_job,
    "green_yellow_common_union": batch.green_yellow_common_union_job,
    "batch_revenue_report": batch.batch_revenue_report_job,
    "fhv_staging_build": batch.fhv_staging_build_job,
    "hvfhv_repartition_write": batch.hvfhv_repartition_write_job,
    "bronze_trip_ingest": batch.bronze_trip_ingest_job,
    "fare_by_pickup_zip": batch.fare_by_pickup_zip_job,
    "parquet_write_modes": batch.parquet_write_modes_job,
    "trips_partitioned_by_day": layout.trips_partitioned_by_day_job,
    "trips_partitioned_clustered": layout.trips_partitioned_clustered_job,
    "warehouse_tables_setup": layout.warehouse_tables_setup_job,
    "vendors_in_date_range": layout.vendors_in_date_range_job,
    "monthly_backfill": layout.monthly_backfill_job,
    "trip_update_delete": maintenance.trip_update_delete_job,
    "ride_message_decode": streams.ride_message_decode_job,
    "message_rejects": streams.message_rejects_job,
    "ride_stream_pass_through": streams.ride_stream_pass_through_job,
    "ride_stream_window_revenue": streams.ride_stream_window_revenue_job,
    "ride_stream_late_correction": streams.ride_stream_late_correction_job,
    "ride_stream_hourly_revenue": streams.ride_stream_hourly_revenue_job,
    "green_trips_publish": streams.green_trips_publish_job,
    "green_stream_to_table": streams.green_stream_to_table_job,
    "green_stream_long_trip_count": streams.green_stream_long_trip_count_job,
    "green_stream_zone_windows": streams.green_stream_zone_windows_job,
    "green_stream_hourly_tips": streams.green_stream_hourly_tips_job,
    "green_stream_sessions": streams.green_stream_sessions_job,
    "green_session_correction": streams.green_session_correction_job,
    "stream_sliding_count": streams.stream_sliding_count_job,
    "stream_upsert_replay": streams.stream_upsert_replay_job,
    "busiest_zone_windows": streams.busiest_zone_windows_job,
    "longest_session": streams.longest_session_job,
    "best_tip_hour": streams.best_tip_hour_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake", description="Run one ridelake job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("output", nargs="?", help="write the result here as Parquet (else print it)")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--fail-on-check", action="store_true",
                        help="trip_model_build: exit non-zero when a declared check fails")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ridelake-{args.job}").getOrCreate()
    if args.job == "trip_model_build" and args.fail_on_check:
        from ridelake.operators.quality import QualityCheckFailed
        try:
            result = build.build_trip_models(spark, args.data_dir, fail_on_check=True)
        except QualityCheckFailed as failed:
            print(failed, file=sys.stderr)
            return 1
    else:
        result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
