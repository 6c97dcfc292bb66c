"""Runnable jobs: each takes a SparkSession and a data folder.

A data folder holds the stored tables as ``<name>.parquet``:
``archives`` (the export bucket), ``staged_lines`` (the staging folder),
``trips`` (the stored trip table) and ``run_markers`` (completion markers).
Each job returns a lazy DataFrame; jobs that write (loads, exports, markers)
perform their writes under a fresh run folder in the shared checkpoint
location and return what they wrote, read back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.functions.names import basename, leading_month, strip_zip
from velotrack.operators import (
    drift, fleet, graph, ingest, models, quality, register, reports, rollups, sequences, sketches, stations, trends,
)
from velotrack.plans import backfill, catalog, curve, exports, increments, storage, uploads
from velotrack.plans.backfill import Warehouse
from velotrack.schema import TRIP_COLUMNS
from velotrack.session import run_folder, shared_root, stored
from velotrack.streaming import archives as stream_archives
from velotrack.streaming import arrivals
from velotrack.streaming import trips as stream_trips
from velotrack.sources import archives as bucket
from velotrack.sources import jdbc
from velotrack.sources.tables import arriving_path, read_markers, read_table, read_trips

DEFAULT_YEAR = "2024"
DEFAULT_STARTDATE = "2024-03-01"


# Daily reports -----------------------------------------------------------

def daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start date over the whole trip table."""
    return reports.daily_trip_count(read_trips(spark, data_dir))


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per start date, whole seconds and HH:MM:SS."""
    return reports.daily_avg_duration(read_trips(spark, data_dir))


def daily_trips_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start date and gender code."""
    return reports.daily_trips_by_gender(read_trips(spark, data_dir))


def daily_gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and trips per start date and gender code (flagship)."""
    return reports.daily_gender_summary(read_trips(spark, data_dir))


def monthly_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four daily reports from one scan, tagged by report name."""
    return reports.report_bundle(read_trips(spark, data_dir))


def month_filter(spark: SparkSession, data_dir: str, startdate: str = DEFAULT_STARTDATE) -> DataFrame:
    """Stored trips starting in the month of ``startdate``."""
    return reports.month_filter(read_trips(spark, data_dir), startdate)


def parameterized_month_report(
    spark: SparkSession, data_dir: str, startdate: str = DEFAULT_STARTDATE
) -> DataFrame:
    """The flagship report for the month of ``startdate`` only; the month is
    selected by SQL with ``startdate`` bound as a parameter."""
    return reports.daily_gender_summary(reports.month_filter_sql(read_trips(spark, data_dir), startdate))


def report_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, whether the four daily reports agree with each other."""
    return reports.report_invariants(read_trips(spark, data_dir))


# Staged CSV ---------------------------------------------------------------

def _staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.positional_records(read_table(spark, data_dir, "staged_lines"), "path")


def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged CSV records as fifteen positional text fields."""
    return _staged_records(spark, data_dir)


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged CSV records converted to the stored types (null where invalid)."""
    return ingest.typed_records(_staged_records(spark, data_dir), "path")


def malformed_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per staged record: valid, or the first column that failed."""
    return ingest.row_verdicts(_staged_records(spark, data_dir), "path")


def null_as_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of valid staged rows, '' where missing, never null."""
    return ingest.text_defaults(_staged_records(spark, data_dir), "path")


# Export bucket ------------------------------------------------------------

def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object of the bucket without its bytes."""
    return bucket.listing(read_table(spark, data_dir, "archives"))


def archive_key_filter(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Keys that mention the year and are not satellite objects."""
    return bucket.key_filter(read_table(spark, data_dir, "archives"), year)


def archive_count(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Number of keys passing the year and satellite filter."""
    return archive_key_filter(spark, data_dir, year).agg(F.count(F.lit(1)).alias("archive_count"))


def archive_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability, member count and expected member of every ZIP object."""
    return bucket.integrity(read_table(spark, data_dir, "archives"))


def zip_member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every readable ZIP, marking the trip CSV to load."""
    return bucket.members(read_table(spark, data_dir, "archives"))


def zip_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the kept CSV member of every readable ZIP."""
    return bucket.expand_members(read_table(spark, data_dir, "archives"))


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the CSV objects uploaded in parts, whose quoted fields may hold line ends."""
    return uploads.csv_objects(read_table(spark, data_dir, "upload_parts"))


def large_archive_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Valid trips of the yearly archives uploaded in parts, of any size.

    Rejected records and whatever could not be read are listed in tables under ``root``.
    """
    return uploads.load_archives(read_table(spark, data_dir, "upload_parts"), root or run_folder(spark, "large_archive_scan"))


# Completion markers and pending work --------------------------------------

def _bucket(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "archives"), read_markers(spark, data_dir)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months already done per service area, from the completion markers."""
    return catalog.ledger(read_markers(spark, data_dir))


def marker_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-feed marker keys with the month read from each."""
    return catalog.marker_months(read_markers(spark, data_dir))


def discover_pending_archives(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """The year's monthly exports that have no completion marker yet."""
    return catalog.pending_exports(*_bucket(spark, data_dir), year).select(
        "key", "area", "ym", "size", "last_modified"
    )


def pending_months(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """(area, ym) pairs still to load."""
    return catalog.pending_months(*_bucket(spark, data_dir), year)


def month_object_names(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Archive, member, staging and marker names of every pending month."""
    return catalog.object_names(catalog.pending_months(*_bucket(spark, data_dir), year))


def stale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done exports re-uploaded after their completion marker."""
    return catalog.stale_exports(*_bucket(spark, data_dir))


# Loads, staging, exports and markers --------------------------------------

def _warehouse(spark: SparkSession, job: str, data_dir: str, seed: bool = True,
               table: str | None = None, root: str | None = None) -> Warehouse:
    """The warehouse under ``root``, or a new one; existing markers are adopted once."""
    wh = Warehouse(root or run_folder(spark, job), table)
    if seed and backfill.read_markers(spark, wh).isEmpty():
        backfill.seed_markers(spark, wh, read_markers(spark, data_dir))
    return wh


def monthly_backfill(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                     table: str | None = None, root: str | None = None) -> DataFrame:
    """Load every pending export of the year, export its reports, mark it done.

    Returns the trip table after the run: stored trips (src_key null) plus
    the valid rows of every loaded export (src_key its archive key).  With
    ``table`` ('database.name') the loaded rows are also a catalog table.
    With ``root`` the warehouse lasts: the next run loads only what is new.
    """
    wh = _warehouse(spark, "monthly_backfill", data_dir, table=table, root=root)
    legacy = read_trips(spark, data_dir)
    backfill.run_backfill(spark, wh, read_table(spark, data_dir, "archives"), legacy, year)
    return backfill.trip_table(spark, wh, legacy)


def daily_run(spark: SparkSession, bucket_dir: str, root: str, trips: DataFrame, run_date: date,
              year: str = DEFAULT_YEAR) -> DataFrame:
    """One scheduled run: load the exports that are new among the ZIP files under ``bucket_dir``.

    ``root`` keeps the warehouse from run to run; ``trips`` are the rows
    stored before it existed.  An unreadable export stays pending and holds up
    no other.  Returns the log of all runs so far.
    """
    wh = Warehouse(root)
    pending = catalog.pending_exports(bucket.bucket_files(spark, bucket_dir), backfill.read_markers(spark, wh), year)
    if keys := [r.key for r in pending.select("key").collect()]:
        backfill.run_backfill(spark, wh, bucket.bucket_files(spark, bucket_dir, keys), trips, year,
                              skip_unreadable=True, run_date=run_date)
    return backfill.runs(spark, wh)


def resume_after_stop(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Finish a run that stopped after unzipping into staging.

    Staged files left by the stopped run are adopted, then replaced from the
    archives (a staged file may be cut off), so the result equals one
    uninterrupted backfill.
    """
    wh = _warehouse(spark, "resume_after_stop", data_dir)
    backfill.adopt_staged_lines(spark, wh, read_table(spark, data_dir, "staged_lines"))
    legacy = read_trips(spark, data_dir)
    backfill.run_backfill(spark, wh, read_table(spark, data_dir, "archives"), legacy, year)
    return backfill.trip_table(spark, wh, legacy)


def unzip_to_staging(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Unpack each pending export's CSV member into the staging table."""
    wh = _warehouse(spark, "unzip_to_staging", data_dir)
    archives = read_table(spark, data_dir, "archives")
    pending = catalog.pending_exports(archives, backfill.read_markers(spark, wh), year)
    keys = [r.key for r in pending.select("key").collect()]
    chosen = archives.filter(F.col("key").isin(keys))
    if bad := backfill.stage_exports(spark, wh, chosen):
        raise backfill.ExportError(f"unreadable exports: {bad}")
    return backfill.staged(spark, wh, keys).select("path", "line_no", "line")


def load_staged_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files already in the staging folder into the trip table.

    Returns the loaded rows with src_month, the month in the file name.
    """
    wh = _warehouse(spark, "load_staged_month", data_dir, seed=False)
    backfill.load_lines(spark, wh, read_table(spark, data_dir, "staged_lines"))
    loaded = backfill.stored_trips(spark, wh)
    return loaded.select(
        *TRIP_COLUMNS,
        F.substring(basename(F.col("src_key")), 1, 6).cast("int").alias("src_month"),
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected staged records raw, with reason and source month; count both kinds of rows per file."""
    wh = _warehouse(spark, "reject_quarantine", data_dir, seed=False)
    backfill.load_lines(spark, wh, read_table(spark, data_dir, "staged_lines"))
    backfill.count_file_rows(spark, wh)
    return backfill.rejects(spark, wh).select(
        "path", "line_no", F.col("src_month").cast("int").alias("src_month"),
        "reject_column", *TRIP_COLUMNS,
    )


def file_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected rows per staged file, from one validation pass."""
    records = _staged_records(spark, data_dir)
    verdicts = ingest.row_verdicts(records, "path")
    return verdicts.groupBy("path").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_rows"),
    )


def report_refresh_months(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Start months a load of the pending exports touches, whose reports it rewrites."""
    wh = _warehouse(spark, "report_refresh_months", data_dir)
    keys = backfill.run_backfill(
        spark, wh, read_table(spark, data_dir, "archives"), read_trips(spark, data_dir), year
    )
    loaded = backfill.stored_trips(spark, wh).filter(F.col("src_key").isin(keys))
    return loaded.groupBy(F.col("ym").cast("int").alias("ym")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("src_key").alias("exports")
    )


def commit_month_markers(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Markers after a successful run: existing ones plus one per loaded export."""
    wh = _warehouse(spark, "commit_month_markers", data_dir)
    backfill.run_backfill(
        spark, wh, read_table(spark, data_dir, "archives"), read_trips(spark, data_dir), year
    )
    return backfill.read_markers(spark, wh).select("key", "body")


def reload_republished_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored rows of done exports re-published after their marker;
    returns the whole stored table, each row with its export in src_key."""
    wh = _warehouse(spark, "reload_republished_month", data_dir)
    stored = read_table(spark, data_dir, "loaded_trips")
    backfill.reload_republished(spark, wh, read_table(spark, data_dir, "archives"), stored)
    return backfill.trip_table(spark, wh, stored)


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace re-published exports and list the gender summary rows that change with them.

    The reports are kept current from each export's stored share of them.
    """
    wh = _warehouse(spark, "incremental_reports", data_dir)
    trips = read_table(spark, data_dir, "loaded_trips")
    increments.store_shares(wh, trips)
    backfill.reload_republished(spark, wh, read_table(spark, data_dir, "archives"), trips, increments.refresh_from_shares)
    return increments.changed_report_rows(
        increments.current_sums(spark, wh, replaced=False), increments.current_sums(spark, wh))


def export_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four daily report files of every month in the trip table."""
    root = run_folder(spark, "export_monthly_reports")
    exports.write_reports(read_trips(spark, data_dir), root)
    return exports.written_reports(spark, root)


def month_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip table split by start month; rows per stored month."""
    path = run_folder(spark, "month_partitioned_write")
    storage.write_month_partitioned(read_trips(spark, data_dir), path)
    return spark.read.parquet(path).groupBy(F.col("ym").cast("int").alias("ym")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trip table by month, sorted by gender and start time."""
    path = run_folder(spark, "clustered_write")
    storage.write_clustered(read_trips(spark, data_dir), path)
    return spark.read.parquet(path).select(*TRIP_COLUMNS, F.col("ym").cast("int").alias("ym"))


def route_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trip table so that filters on station and on time both skip files."""
    path = run_folder(spark, "route_clustered_write")
    curve.write_curve_clustered(read_trips(spark, data_dir), path)
    return spark.read.parquet(path).select(*TRIP_COLUMNS)


# Station, bike, quality and trend analytics -------------------------------

def station_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean duration per start station and date."""
    return stations.daily_departures(read_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net change per station and date."""
    return stations.net_flow(read_trips(spark, data_dir))


def station_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations ranked by departures within each month."""
    return stations.rank_by_month(read_trips(spark, data_dir))


def station_dimension_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per station."""
    return stations.dimension_latest(read_trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned spelling of each station with its period of use."""
    return stations.name_history(read_trips(spark, data_dir))


def trips_with_station_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its stations as the register described them at the time."""
    return register.with_station_versions(read_trips(spark, data_dir), read_table(spark, data_dir, "station_versions"))


def bike_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riding time per bike and date."""
    return trends.bike_daily_utilization(read_trips(spark, data_dir))


def long_trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with impossible times or durations."""
    return quality.long_trip_outliers(read_trips(spark, data_dir))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips present more than once."""
    return quality.duplicate_rows(read_trips(spark, data_dir))


def _per_export(spark: SparkSession, data_dir: str, report) -> DataFrame:
    """A report over export lines, with zeros for readable exports that have none."""
    archives = read_table(spark, data_dir, "archives")
    found = report(bucket.expand_members(archives))
    readable = quality.monthly_exports(bucket.members(archives).filter("kept").select("key")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns if c not in ("key", "ym")]
    month = [leading_month(basename(F.col("key"))).alias("ym")] if "ym" in found.columns else []
    return readable.join(found.drop("ym"), "key", "left").select("key", *month, *counts)


def column_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of every monthly file moved from the area's previous month."""
    exports_of = catalog.any_exports(read_table(spark, data_dir, "archives"))
    lines = bucket.expand_members(exports_of)
    rows = ingest.valid_rows(ingest.positional_records(lines, "key"), "key").select(
        "key", strip_zip(basename(F.col("key"))).alias("member"), *TRIP_COLUMNS)
    large = large_archive_scan(spark, data_dir).withColumnRenamed("src_key", "key")
    return drift.column_drift(stored(drift.value_counts(rows.unionByName(large)), "column_drift_audit"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly export, valid rows inside, before and after its month."""
    return _per_export(spark, data_dir, quality.late_rows)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly export: lines, records, valid, rejected and repeats."""
    return _per_export(spark, data_dir, quality.file_quality)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per done export or stored source, the valid rows missing from the stored table or surplus in it."""
    archives, markers = _bucket(spark, data_dir)
    stored = read_table(spark, data_dir, "loaded_trips")
    keys = catalog.done_exports(archives, markers).select("key").union(stored.select("src_key")).distinct()
    folder = run_folder(spark, "load_reconciliation")
    bucket.unpack_members(archives.join(keys, "key", "left_semi"), f"{folder}/files").write.parquet(f"{folder}/lines")
    return quality.reconciliation(keys, spark.read.schema(bucket.LINES_SCHEMA).parquet(f"{folder}/lines"), stored)


def reject_reasons_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly export, rejected records by failing column."""
    return quality.reject_reasons(bucket.expand_members(read_table(spark, data_dir, "archives")))


def usertype_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per cleaned user type and their share."""
    return trends.usertype_mix(read_trips(spark, data_dir))


def rider_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per rider age band."""
    return trends.age_bands(read_trips(spark, data_dir))


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with a trailing seven-calendar-day total."""
    return trends.rolling_7day(read_trips(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and change against the previous calendar month."""
    return trends.month_over_month(read_trips(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by hour of day, weekdays against weekends."""
    return trends.hourly_profile(read_trips(spark, data_dir))


def top_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used routes of each month."""
    return trends.top_routes(read_trips(spark, data_dir))


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line distance and speed statistics per month."""
    return trends.distance_stats(read_trips(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of round trips per month."""
    return trends.round_trip_share(read_trips(spark, data_dir))


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest day of each month."""
    return trends.peak_days(read_trips(spark, data_dir))


def approx_distinct_bikes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bikes per day."""
    return sketches.distinct_bikes_daily(read_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per month."""
    return sketches.duration_quantiles(read_trips(spark, data_dir))


def approx_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest start stations."""
    return sketches.top_start_stations(read_trips(spark, data_dir))


def duration_sketch_rollup(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Duration percentiles of the ``days`` dates up to each date, from one stored sketch per date."""
    sketches_of_days = stored(rollups.daily_duration_sketches(read_trips(spark, data_dir)), "duration_sketches")
    return rollups.trailing_percentiles(sketches_of_days, days)


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """A one-percent sample of trips within every month and gender."""
    return sketches.stratified_sample(read_trips(spark, data_dir), fraction)


# Fleet and station needs --------------------------------------------------------

def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment of each day."""
    return fleet.peak_concurrent_trips(read_trips(spark, data_dir))


def station_bikes_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes each station must hold when a day begins, so that it never runs empty."""
    return fleet.bikes_needed(read_trips(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest other stations of every station."""
    shared_root(spark)
    return fleet.nearest_stations(read_trips(spark, data_dir))


# Bike sequences -------------------------------------------------------------

def bike_relocation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a bike's next trip starts away from where its last one ended."""
    return sequences.relocation_gaps(read_trips(spark, data_dir))


def bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bike's usage sessions over the whole trip table."""
    return sequences.usage_sessions(read_trips(spark, data_dir))


# Station network --------------------------------------------------------------

def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stations connected by trips, labelled by their smallest id."""
    return graph.components(read_trips(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each station over trip flows."""
    return graph.pagerank(read_trips(spark, data_dir))


# Models -------------------------------------------------------------------------

def station_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service zones of stations by position (k-means)."""
    return models.station_zones(read_trips(spark, data_dir))


def usertype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual customer against subscriber classifier, trained before April 2024."""
    return models.usertype_classifier(read_trips(spark, data_dir))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of June 2024 daily trips from the days before it."""
    return models.demand_forecast(read_trips(spark, data_dir))


# Streams --------------------------------------------------------------------------
# With ``root`` a stream goes on from the checkpoint it left there.

def streaming_daily_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily trip counts kept current over the stream of trip files."""
    root = root or run_folder(spark, "streaming_daily_counts")
    stream_trips.daily_counts(stream_trips.trip_stream(spark, arriving_path(data_dir, "trips")), f"{root}/out", f"{root}/checkpoint")
    return stream_trips.latest_view(spark, f"{root}/out", ["date"])


def streaming_hourly_station_departures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly departures per start station kept current over the stream."""
    root = root or run_folder(spark, "streaming_hourly_station_departures")
    stream_trips.hourly_station_departures(
        stream_trips.trip_stream(spark, arriving_path(data_dir, "trips")), f"{root}/out", f"{root}/checkpoint"
    )
    return stream_trips.latest_view(spark, f"{root}/out", ["window_start", "station_id"])


def streaming_dedup_trips(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct trip rows out of a stream with retried, repeated rows."""
    root = root or run_folder(spark, "streaming_dedup_trips")
    stream_trips.dedup_rows(stream_trips.trip_stream(spark, arriving_path(data_dir, "trips")), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(*TRIP_COLUMNS)


def streaming_bike_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Bike usage sessions kept current over the stream of trip files, ``max_files`` of them a batch."""
    root = root or run_folder(spark, "streaming_bike_sessions")
    stream_trips.bike_sessions(
        stream_trips.trip_stream(spark, arriving_path(data_dir, "trips"), max_files), f"{root}/rows", f"{root}/out",
        f"{root}/checkpoint",
    )
    return stream_trips.current_sessions(spark, f"{root}/out")


def missing_export_alerts(spark: SparkSession, data_dir: str, grace_days: int = arrivals.GRACE_DAYS,
                          root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Monthly exports that did not arrive within ``grace_days`` days of the next month, over the stream of uploads."""
    root = root or run_folder(spark, "missing_export_alerts")
    stream = stream_archives.archive_stream(spark, arriving_path(data_dir, "archives"), max_files)
    arrivals.watch(stream, root, grace_days)
    return arrivals.current_alerts(spark, f"{root}/alerts")


def streaming_archive_ingest(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                             root: str | None = None) -> DataFrame:
    """Load, report and mark arriving exports once each; returns the trip table."""
    wh = _warehouse(spark, "streaming_archive_ingest", data_dir, root=root)
    legacy = read_trips(spark, data_dir)
    stream = stream_archives.archive_stream(spark, arriving_path(data_dir, "archives"))
    stream_archives.ingest(stream, wh, legacy, year, f"{wh.root}/checkpoint")
    return backfill.trip_table(spark, wh, legacy)


# External database ------------------------------------------------------------------

def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str, driver: str,
                   table: str = "TRIPS") -> DataFrame:
    """Write the trips to a SQL database and read daily counts back from it.

    ``url`` and ``driver`` name a database the deployment runs; the job
    opens none of its own.
    """
    jdbc.write_trips(read_trips(spark, data_dir), url, table, driver)
    return jdbc.daily_counts_from_db(spark, url, table, driver).orderBy("date")
