"""Registry of the named jobs and reports that require only a raw data directory. Each takes ``(spark, data_dir)``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripstrata.analysis import (
    boroughs,
    daily,
    estimates,
    flows,
    market,
    prices,
    recovery,
    rhythm,
    rideshare,
    spending,
    traffic,
)
from tripstrata.explore import profile, raw, views
from tripstrata.models import (
    anomalies,
    clusters,
    forecast,
    level_shift,
    tariff,
    trip_outcomes,
)
from tripstrata.networks import balancing, centrality, communities, travel_times
from tripstrata.plans import (
    enriched,
    incremental,
    marts,
    refresh,
    restatement,
    silver,
    yearly,
)
from tripstrata.quality import (
    audits,
    editions,
    fares,
    meters,
    quarantine,
    reconcile,
    value_drift,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS_BY_TOPIC: dict[str, tuple[Report, ...]] = {
    "Warehouse": (
        silver.build_silver_yellow,
        silver.build_silver_rideshare,
        marts.trips_by_year,
        marts.trips_by_period,
        marts.trips_by_hour,
        marts.trips_by_zone,
        marts.mode_shift_yoy,
        marts.cross_mode_marts,
        refresh.build_all,
        yearly.silver_partitioned_by_year,
        incremental.replace_reissued_months,
        restatement.merge_period_mart,
        enriched.trips_with_zones,
    ),
    "Exploration": (
        profile.profile_dataset,
        raw.ingest_schema_drift,
        raw.scan_parquet_glob,
        raw.scan_parquet_paths,
        raw.project_columns,
        raw.preview_rows,
        raw.long_trips,
        raw.row_count,
        raw.raw_year_counts,
        raw.raw_study_year_counts,
        views.conform_yellow,
        views.conform_rideshare,
        views.zone_lookup_csv,
        views.union_by_name,
        views.filter_study_years,
        views.filter_since,
        views.study_window,
        views.trips_with_mode,
        views.calendar_parts,
        views.join_zones,
        views.sorted_head,
        views.trips_by_year_mode,
        views.parquet_roundtrip,
    ),
    "Data quality": (
        audits.timestamp_audit,
        audits.late_trip_audit,
        audits.column_quality_by_file,
        value_drift.file_value_drift,
        meters.meter_vendor_audit,
        audits.duplicate_trip_audit,
        audits.unmatched_zone_audit,
        fares.net_fare_reversals,
        fares.route_fare_outliers,
        editions.reissue_changes,
        quarantine.quarantine_bad_trips,
        reconcile.reconcile_layers,
    ),
    "Recovery and market share": (
        recovery.monthly_average,
        recovery.recovery_vs_baseline,
        recovery.monthly_recovery,
        recovery.zone_recovery,
        market.mode_share,
        market.share_vs_baseline,
        market.share_shift_decomposition,
        market.distance_band_share,
        market.service_zone_shift,
    ),
    "Rideshare": (
        rideshare.operator_share,
        rideshare.operator_take_rate,
        rideshare.base_turnover,
        rideshare.pickup_wait_times,
        rideshare.shared_ride_requests,
    ),
    "Places": (
        boroughs.borough_mix,
        boroughs.borough_mode_share,
        boroughs.borough_mode_shift,
        boroughs.trip_volume_cube,
        flows.borough_flows,
        flows.top_routes,
        flows.zone_net_flow,
    ),
    "Times": (
        rhythm.peak_hours,
        rhythm.hourly_mode_ratio,
        rhythm.weekday_hour_profile,
        rhythm.hourly_shape_change,
        daily.daily_trips_rolling,
        daily.unusual_volume_days,
        daily.collapse_and_rebound,
        traffic.speed_by_hour,
        traffic.peak_concurrent_trips,
    ),
    "Spending": (
        spending.fares_by_period,
        spending.payment_and_tip_mix,
        spending.passenger_count_mix,
        spending.route_fare_gap,
        prices.fare_price_index,
        prices.charges_beyond_fare,
    ),
    "Estimates": (
        estimates.approx_trip_quantiles,
        estimates.approx_distinct_routes,
        estimates.approx_heavy_routes,
        estimates.sampled_mode_share,
    ),
    "Networks": (
        centrality.zone_flow_rank,
        travel_times.zone_travel_times,
        communities.zone_communities,
        balancing.route_matrix_balance,
    ),
    "Models": (
        tariff.fare_model,
        trip_outcomes.trip_duration_model,
        trip_outcomes.tip_model,
        trip_outcomes.mode_choice_model,
        clusters.zone_profile_clusters,
        forecast.zone_demand_forecast,
        level_shift.zone_collapse_dates,
        anomalies.trip_anomaly_scores,
    ),
}

REPORTS: dict[str, Report] = {
    report.__name__: report
    for reports in REPORTS_BY_TOPIC.values()
    for report in reports
}
