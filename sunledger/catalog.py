"""Ready-to-run jobs over a folder of tables.

Each function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns the job's result as a
lazy DataFrame over the whole tables.  Parameters that a scheduled run
would pass (a range, an ``as_of`` time) default to the whole data: ranges
are open, and ``as_of`` is the latest meter reading in the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger import session
from sunledger.operators import align, counters, hourly, inverter, quality, spells, telegrams, timegrid, yields
from sunledger.plans import battery, corrections, export, ingest, jobs, reports, usage
from sunledger.sources import schemas, tables
from sunledger.sources.sinks import path_exists
from sunledger.streaming import counters as stream_counters
from sunledger.streaming import ingest as stream_ingest_job
from sunledger.streaming import status as stream_status_job
from sunledger.streaming import telegrams as stream_telegrams_job
from sunledger.streaming import uploads as stream_uploads


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.configure(spark)
    return tables.read_table(spark, folder, name)


def latest_meter_sample(spark: SparkSession, folder: str) -> dt.datetime:
    """The latest meter reading time, used as the default ``as_of``."""
    return _t(spark, folder, "meter").agg(F.max("sample")).first()[0]


# -- scans -------------------------------------------------------------------

def read_readings(spark, folder):
    session.configure(spark)
    return tables.read_readings(spark, "meter", folder)


def read_frames(spark, folder):
    session.configure(spark)
    return tables.read_frames(spark, folder)


def read_chunks(spark, folder):
    session.configure(spark)
    return tables.read_chunks(spark, folder)


# -- time grid -----------------------------------------------------------------

def filter_range(spark, folder):
    return timegrid.filter_range(_t(spark, folder, "meter"), "date", "2021-01-01", "2023-12-31")


def day_spine(spark, folder):
    return timegrid.day_spine(_t(spark, folder, "meter"), -1)


def snap_first(spark, folder):
    return timegrid.snap_first(_t(spark, folder, "inverter"))


def snap_on_grid(spark, folder):
    return timegrid.snap_on_grid(_t(spark, folder, "meter"))


def with_period(spark, folder):
    return timegrid.with_period(_t(spark, folder, "meter"), "YYYY-MM")


# -- counters --------------------------------------------------------------------

def daily_floor(spark, folder):
    return counters.daily_floor(_t(spark, folder, "inverter"))


def rebase_daily_yield(spark, folder):
    return counters.rebase_daily_yield(_t(spark, folder, "inverter"))


def zero_stale_prefix(spark, folder):
    return counters.zero_stale_prefix(_t(spark, folder, "inverter"))


def counter_deltas(spark, folder):
    return counters.counter_deltas(_t(spark, folder, "meter"))


def prior_day_baseline(spark, folder):
    return counters.prior_day_baseline(_t(spark, folder, "meter"))


def daily_generation(spark, folder):
    return counters.repaired_daily_generation(_t(spark, folder, "inverter"))


def period_generation(spark, folder):
    return counters.period_generation(_t(spark, folder, "inverter"))


def period_yield(spark, folder):
    return counters.period_yield(_t(spark, folder, "inverter"), "month")


def meter_today(spark, folder):
    return counters.meter_today(_t(spark, folder, "meter"), latest_meter_sample(spark, folder))


def generation_today(spark, folder):
    return counters.generation_today(
        _t(spark, folder, "inverter"), _t(spark, folder, "sites"), latest_meter_sample(spark, folder)
    )


def daily_yield_repairs(spark, folder):
    return counters.daily_yield_repairs(_t(spark, folder, "inverter"))


# -- usage report ------------------------------------------------------------------

def usage_report(spark, folder):
    return usage.usage_report(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def usage_ratios(spark, folder):
    u = usage.usage_report(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))
    return usage.usage_ratios(u, _t(spark, folder, "sites"))


def usage_totals(spark, folder):
    u = usage.usage_report(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))
    return usage.usage_totals(u, _t(spark, folder, "sites"))


def usage_summary(spark, folder):
    return usage.usage_summary(
        _t(spark, folder, "meter"), _t(spark, folder, "inverter"), _t(spark, folder, "sites"), "2021-01-01", None
    )


# -- inverter captures ----------------------------------------------------------------

def validate_frames(spark, folder):
    return inverter.validate_frames(_t(spark, folder, "frames"))


def decode_frames(spark, folder):
    return inverter.decode_frames(_t(spark, folder, "frames"))


def screen_readings(spark, folder):
    """Screen the decoded readings; accepted and quarantined ones are stored apart."""
    rows = inverter.screen_readings(_t(spark, folder, "frames")).withColumn("accepted", F.col("quarantine_reason").isNull())
    path = session.scratch_path(spark, "screened")
    rows.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).drop("accepted")


def signed_temperature(spark, folder):
    return inverter.signed_temperature(_t(spark, folder, "inverter"))


def first_valid_attempt(spark, folder):
    return inverter.first_valid_attempt(_t(spark, folder, "frames"), 3)


def reset_waiting_yield(spark, folder):
    return inverter.reset_waiting_yield(inverter.accepted_readings(_t(spark, folder, "frames")))


def dc_power(spark, folder):
    return inverter.dc_power(inverter.accepted_readings(_t(spark, folder, "frames")))


def mask_absent_phases(spark, folder):
    return inverter.mask_absent_phases(inverter.accepted_readings(_t(spark, folder, "frames")))


def conform_inverter(spark, folder):
    return inverter.conform_inverter(inverter.accepted_readings(_t(spark, folder, "frames")))


def frame_reject_summary(spark, folder):
    return quality.frame_reject_summary(_t(spark, folder, "frames"))


def device_clock_drift(spark, folder):
    return quality.device_clock_drift(_t(spark, folder, "frames"))


def poll_success_daily(spark, folder):
    return quality.poll_success_daily(_t(spark, folder, "frames"))


def ingest_conflicts(spark, folder):
    return quality.ingest_conflicts(_t(spark, folder, "frames"), _t(spark, folder, "inverter"))


# -- audits and fleet views -------------------------------------------------------------

def meter_gap_days(spark, folder):
    return quality.meter_gap_days(_t(spark, folder, "meter"))


def inverter_gap_days(spark, folder):
    return quality.inverter_gap_days(_t(spark, folder, "inverter"))


def meter_capture_conflicts(spark, folder):
    return quality.meter_capture_conflicts(_t(spark, folder, "chunks"), _t(spark, folder, "meter"))


def counter_regressions(spark, folder):
    return quality.counter_regressions(_t(spark, folder, "meter"))


def peak_power_days(spark, folder):
    return quality.peak_power_days(_t(spark, folder, "inverter"))


def specific_yield_ranking(spark, folder):
    return quality.specific_yield_ranking(_t(spark, folder, "inverter"), _t(spark, folder, "sites"), 10)


def approx_power_quantiles(spark, folder):
    return quality.approx_power_quantiles(_t(spark, folder, "inverter"))


def yield_vs_fleet(spark, folder):
    return quality.yield_vs_fleet(_t(spark, folder, "inverter"), _t(spark, folder, "sites"))


def gap_day_generation(spark, folder):
    return yields.gap_day_generation(_t(spark, folder, "inverter"), _t(spark, folder, "sites"))


def yield_breaks(spark, folder):
    return yields.yield_breaks(_t(spark, folder, "inverter"), _t(spark, folder, "sites"))


def hourly_energy(spark, folder):
    return hourly.hourly_energy(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def inverter_status_spells(spark, folder):
    return spells.inverter_status_spells(_t(spark, folder, "frames"))


def site_health_daily(spark, folder):
    return quality.site_health_daily(*(_t(spark, folder, name) for name in ("meter", "inverter", "frames", "chunks")))


def battery_savings(spark, folder):
    return battery.battery_savings(_t(spark, folder, "meter"))


def typical_day(spark, folder):
    return reports.typical_day(_status(spark, folder))


def fleet_daily_energy(spark, folder):
    return quality.fleet_daily_energy(reports.daily_output(_t(spark, folder, "meter"), _t(spark, folder, "inverter")))


# -- alignment and reports -------------------------------------------------------------------

def align_streams(spark, folder):
    return align.align_streams(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def since_midnight(spark, folder):
    return align.since_midnight(_t(spark, folder, "meter"))


def fill_yield(spark, folder):
    return align.fill_yield(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def status_report(spark, folder):
    return align.status_report(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def interval_consumption(spark, folder):
    return align.interval_consumption(align.status_report(_t(spark, folder, "meter"), _t(spark, folder, "inverter")))


def adjacent_period(spark, folder):
    return align.adjacent_period(_t(spark, folder, "meter"))


def daily_output(spark, folder):
    return reports.daily_output(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def daily_self_consumption(spark, folder):
    return usage.daily_self_consumption(daily_output(spark, folder))


def year_over_year(spark, folder):
    return reports.year_over_year(_t(spark, folder, "inverter"), _t(spark, folder, "sites"), 2021, 2022)


def energy_snapshot(spark, folder):
    return reports.energy_snapshot(
        _t(spark, folder, "meter"), _t(spark, folder, "inverter"), _t(spark, folder, "sites"), latest_meter_sample(spark, folder)
    )


def sensor_states(spark, folder):
    return reports.sensor_states(energy_snapshot(spark, folder))


# -- meter serial text -----------------------------------------------------------------------

def assemble_telegrams(spark, folder):
    return telegrams.assemble_telegrams(_t(spark, folder, "chunks"), telegrams.DEFAULT_HEADER)


def extract_obis(spark, folder):
    return telegrams.extract_obis(telegrams.assemble_telegrams(_t(spark, folder, "chunks")))


def pivot_meter(spark, folder):
    return telegrams.pivot_meter(telegrams.assemble_telegrams(_t(spark, folder, "chunks")))


def unmapped_codes(spark, folder):
    return telegrams.unmapped_codes(telegrams.assemble_telegrams(_t(spark, folder, "chunks")))


def telegram_quality(spark, folder):
    return telegrams.telegram_quality(_t(spark, folder, "chunks"), telegrams.DEFAULT_HEADER)


# -- ingest -----------------------------------------------------------------------------------

def inverter_capture_ingest(spark, folder):
    """Ingest the captured datagrams into a new table beside the stored one; the appended rows."""
    frames, stored = _t(spark, folder, "frames"), _t(spark, folder, "inverter")
    base = session.scratch_path(spark, "inverter-ingest")
    return ingest.run_inverter_ingest(spark, frames, f"{base}/inverter", f"{base}/quarantine", f"{base}/failed", stored)


def meter_capture_ingest(spark, folder):
    """Ingest the serial text into a new table beside the stored one; the appended rows."""
    chunks, stored = _t(spark, folder, "chunks"), _t(spark, folder, "meter")
    base = session.scratch_path(spark, "meter-ingest")
    return ingest.run_meter_ingest(spark, chunks, f"{base}/meter", f"{base}/quarantine", f"{base}/unmapped", stored=stored)


def append_new(spark, folder):
    """Insert-if-absent of the captured inverter readings into the stored inverter table."""
    incoming = inverter.capture_candidates(_t(spark, folder, "frames"))
    rows = ingest.append_new(incoming, _t(spark, folder, "inverter"), ["poll_id", "attempt"])
    rows = rows.select(*[c for c in incoming.columns if c not in ("poll_id", "attempt")])
    return ingest.append_rows(spark, rows, session.scratch_path(spark, "appended"))


def export_json(spark, folder):
    """Write the stored inverter readings as JSON lines; the records as read back, with their keys."""
    readings, path = _t(spark, folder, "inverter"), session.scratch_path(spark, "json")
    export.write_json(readings, path)
    field = lambda name, kind: F.get_json_object("value", f"$.{name}").cast(kind).alias(name)
    return spark.read.text(path).select(field("site_id", "long"), field("sample", "timestamp_ntz"), F.col("value").alias("json"))


# -- uploads and dashboard ----------------------------------------------------------------------

def _status(spark, folder):
    return align.status_report(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def status_lines(spark, folder):
    return export.status_lines(_status(spark, folder))


def status_lines_fixed_range(spark, folder):
    return export.hourly_status_lines(_t(spark, folder, "meter"), _t(spark, folder, "inverter"))


def batch_lines(spark, folder):
    return export.batch_lines(status_lines(spark, folder))


def daily_forms(spark, folder):
    return export.daily_forms(daily_output(spark, folder))


def status_upload(spark, folder):
    """Store the upload requests for the hour up to the latest meter reading in an outbox."""
    as_of, box = latest_meter_sample(spark, folder), session.scratch_path(spark, "outbox")
    return jobs.run_status_upload(spark, _t(spark, folder, "meter"), _t(spark, folder, "inverter"), box, as_of=as_of)


def daily_output_upload(spark, folder):
    """Store the daily forms of the latest meter reading's day and the day before in an outbox."""
    as_of, box = latest_meter_sample(spark, folder), session.scratch_path(spark, "outbox")
    return jobs.run_daily_output_upload(spark, _t(spark, folder, "meter"), _t(spark, folder, "inverter"), box, as_of)


def late_output_corrections(spark, folder):
    """Queue the daily forms that captures not yet stored would change; old and new forms."""
    m, i, c, f = (_t(spark, folder, name) for name in ("meter", "inverter", "chunks", "frames"))
    return corrections.run_output_corrections(spark, m, i, c, f, session.scratch_path(spark, "outbox"))


def write_outbox(spark, folder):
    """Store all status and daily uploads in an outbox; its requests, one per ``(site_id, kind, batch_no)``."""
    daily = export.daily_forms(daily_output(spark, folder)).select(
        "site_id", F.lit(export.OUTPUT_KIND).alias("kind"),
        F.date_format("day", "yyyyMMdd").cast("long").alias("batch_no"), "body",
    )
    requests = jobs.status_requests(_t(spark, folder, "meter"), _t(spark, folder, "inverter")).unionByName(daily)
    return export.write_outbox(spark, requests, session.scratch_path(spark, "outbox"))


def sensor_refresh(spark, folder):
    """Publish the sensor states as of the latest meter reading."""
    as_of, states = latest_meter_sample(spark, folder), session.scratch_path(spark, "states")
    return jobs.run_sensor_refresh(
        spark, _t(spark, folder, "meter"), _t(spark, folder, "inverter"), _t(spark, folder, "sites"), states, as_of
    )


# -- streams, replayed over the whole folder -------------------------------------------------------

def _read_or_empty(spark, path, schema_ddl):
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema_ddl)


def _ingested(spark, folder) -> str:
    """Replay the captured datagrams as a stream; the folder that holds what it stored."""
    session.configure(spark)
    base = session.scratch_path(spark, "stream-ingest")
    q = stream_ingest_job.start_ingest(
        spark, tables.stream_table(spark, folder, "frames"), f"{base}/appended", f"{base}/checkpoint",
        f"{base}/quarantine", stored=_t(spark, folder, "inverter"),
    )
    q.awaitTermination()
    return base


def stream_ingest(spark, folder):
    """Replay the captured datagrams as a stream; the rows appended next to the stored inverter table."""
    return _read_or_empty(spark, f"{_ingested(spark, folder)}/appended", schemas.INVERTER).select(*schemas.INVERTER_COLUMNS)


def stream_ingest_quarantine(spark, folder):
    """Replay the captured datagrams as a stream; the rejected attempts with the batch that stored them."""
    return stream_ingest_job.read_quarantine(spark, f"{_ingested(spark, folder)}/quarantine")


def stream_telegrams(spark, folder):
    """Replay the serial text as a stream; the meter rows of every completed telegram."""
    session.configure(spark)
    base = session.scratch_path(spark, "stream-telegrams")
    q = stream_telegrams_job.start_telegrams(spark, tables.stream_table(spark, folder, "chunks"), f"{base}/rows", f"{base}/checkpoint")
    q.awaitTermination()
    return _read_or_empty(spark, f"{base}/rows", schemas.METER).select(*schemas.METER_COLUMNS)


def stream_status(spark, folder):
    """Replay the meter readings as a stream; the status table kept current."""
    session.configure(spark)
    base = session.scratch_path(spark, "stream-status")
    q = stream_status_job.start_status(
        spark, tables.stream_table(spark, folder, "meter"), _t(spark, folder, "inverter"),
        f"{base}/store", f"{base}/status", f"{base}/checkpoint",
    )
    q.awaitTermination()
    return stream_status_job.read_status(spark, f"{base}/status")


def stream_daily_upload(spark, folder):
    """Replay all captures as one stream; every day's upload form over the stored and the streamed readings."""
    session.configure(spark)
    base = session.scratch_path(spark, "stream-uploads")
    captures = (tables.stream_table(spark, folder, name) for name in ("frames", "chunks"))
    q = stream_uploads.start_daily_uploads(
        spark, *captures, _t(spark, folder, "meter"), _t(spark, folder, "inverter"), f"{base}/tables", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return stream_uploads.read_forms(spark, f"{base}/tables")


def stream_daily_counters(spark, folder):
    """Replay the meter readings as a stream; live per-site, per-day counter extremes (lateness covers the data)."""
    session.configure(spark)
    first, last = _t(spark, folder, "meter").agg(F.min("sample"), F.max("sample")).first()
    lateness = f"{(last - first).days + 1 if first else 1} days"
    base = session.scratch_path(spark, "stream-counters")
    q = stream_counters.start_daily_counters(
        spark, tables.stream_table(spark, folder, "meter"), f"{base}/table", f"{base}/checkpoint", lateness
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*stream_counters.COUNTER_COLUMNS)
