"""Results of trip, bucket and marker queries against DuckDB reference SQL."""

import pytest

from helpers import duck, same_rows
from velotrack import jobs
from velotrack.operators import fleet, quality, register, reports, stations, trends
from velotrack.plans import catalog
from velotrack.sources import archives

CASES = {
    "daily_trip_count": (jobs.daily_trip_count, reports.DAILY_TRIP_COUNT_SQL),
    "daily_avg_duration": (jobs.daily_avg_duration, reports.DAILY_AVG_DURATION_SQL),
    "daily_trips_by_gender": (jobs.daily_trips_by_gender, reports.DAILY_TRIPS_BY_GENDER_SQL),
    "daily_gender_summary": (jobs.daily_gender_summary, reports.DAILY_GENDER_SUMMARY_SQL),
    "monthly_report_bundle": (jobs.monthly_report_bundle, reports.REPORT_BUNDLE_SQL),
    "month_filter": (jobs.month_filter, reports.MONTH_FILTER_MARCH_2024_SQL),
    "parameterized_month_report": (jobs.parameterized_month_report, reports.MARCH_2024_GENDER_SUMMARY_SQL),
    "report_invariant_check": (jobs.report_invariant_check, reports.REPORT_INVARIANTS_SQL),
    "station_daily_departures": (jobs.station_daily_departures, stations.DAILY_DEPARTURES_SQL),
    "station_net_flow": (jobs.station_net_flow, stations.NET_FLOW_SQL),
    "station_rank_by_month": (jobs.station_rank_by_month, stations.RANK_BY_MONTH_SQL),
    "station_dimension_latest": (jobs.station_dimension_latest, stations.STATION_DIMENSION_SQL),
    "station_name_history": (jobs.station_name_history, stations.NAME_HISTORY_SQL),
    "trip_distance_stats": (jobs.trip_distance_stats, trends.TRIP_DISTANCE_SQL),
    "bike_daily_utilization": (jobs.bike_daily_utilization, trends.BIKE_DAILY_UTILIZATION_SQL),
    "long_trip_outliers": (jobs.long_trip_outliers, quality.LONG_TRIP_OUTLIERS_SQL),
    "duplicate_trip_audit": (jobs.duplicate_trip_audit, quality.DUPLICATE_ROWS_SQL),
    "usertype_monthly_mix": (jobs.usertype_monthly_mix, trends.USERTYPE_MIX_SQL),
    "rider_age_bands": (jobs.rider_age_bands, trends.AGE_BANDS_SQL),
    "rolling_7day_trips": (jobs.rolling_7day_trips, trends.ROLLING_7DAY_SQL),
    "month_over_month_growth": (jobs.month_over_month_growth, trends.MONTH_OVER_MONTH_SQL),
    "hourly_demand_profile": (jobs.hourly_demand_profile, trends.HOURLY_PROFILE_SQL),
    "top_routes_monthly": (jobs.top_routes_monthly, trends.TOP_ROUTES_SQL),
    "round_trip_share": (jobs.round_trip_share, trends.ROUND_TRIP_SHARE_SQL),
    "peak_days": (jobs.peak_days, trends.PEAK_DAYS_SQL),
    "peak_concurrent_trips": (jobs.peak_concurrent_trips, fleet.PEAK_CONCURRENT_SQL),
    "station_bikes_needed": (jobs.station_bikes_needed, fleet.BIKES_NEEDED_SQL),
    "nearest_stations": (jobs.nearest_stations, fleet.NEAREST_STATIONS_SQL),
    "trips_with_station_version": (jobs.trips_with_station_version, register.STATION_VERSIONS_SQL),
    "ledger_scan": (jobs.ledger_scan, catalog.LEDGER_SQL),
    "marker_key_filter": (jobs.marker_key_filter, catalog.MARKER_MONTHS_SQL),
    "discover_pending_archives": (jobs.discover_pending_archives, catalog.PENDING_EXPORTS_2024_SQL),
    "pending_months": (jobs.pending_months, catalog.PENDING_MONTHS_2024_SQL),
    "month_object_names": (jobs.month_object_names, catalog.OBJECT_NAMES_2024_SQL),
    "stale_exports": (jobs.stale_exports, catalog.STALE_EXPORTS_SQL),
    "archive_listing": (jobs.archive_listing, archives.LISTING_SQL),
    "archive_key_filter": (jobs.archive_key_filter, archives.KEY_FILTER_2024_SQL),
    "archive_count": (jobs.archive_count, archives.KEY_COUNT_2024_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    d = str(data_dir / folder)
    ok, why = same_rows(job(spark, d), duck(d, sql))
    assert ok, why
