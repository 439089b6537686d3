"""Scheduled jobs: status and daily uploads into the outbox, and the dashboard refresh.

Each job has a ``*_requests``/``*_states`` function that builds its rows as
a lazy DataFrame and a ``run_*`` function that also performs the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions import timefn as tf
from sunledger.operators.align import status_report
from sunledger.plans import export, reports
from sunledger.session import scratch_path


def status_requests(meter: DataFrame, inverter: DataFrame, start=None, end=None, as_of=None, null_text: str = "") -> DataFrame:
    """Status upload requests for ``[start, end]`` (default: the hour up to ``as_of``)."""
    if start is None and end is None and as_of is not None:
        end = tf.as_datetime(as_of)
        start = end - dt.timedelta(hours=1)
    status = status_report(meter, inverter, start, end)
    lines = export.status_lines(status, null_text)
    batches = export.batch_lines(lines)
    return batches.select("site_id", F.lit(export.STATUS_KIND).alias("kind"), "batch_no", "body")


def output_requests(meter: DataFrame, inverter: DataFrame, as_of) -> DataFrame:
    """Daily output upload requests for yesterday and today, relative to ``as_of``."""
    today = tf.as_date(as_of)
    daily = reports.daily_output(meter, inverter, today - dt.timedelta(days=1), today)
    forms = export.daily_forms(daily)
    return forms.select(
        "site_id",
        F.lit(export.OUTPUT_KIND).alias("kind"),
        F.date_format("day", "yyyyMMdd").cast("long").alias("batch_no"),
        "body",
    )


def run_status_upload(spark: SparkSession, meter, inverter, outbox_path: str, start=None, end=None, as_of=None) -> DataFrame:
    return export.write_outbox(spark, status_requests(meter, inverter, start, end, as_of), outbox_path)


def run_daily_output_upload(spark: SparkSession, meter, inverter, outbox_path: str, as_of) -> DataFrame:
    return export.write_outbox(spark, output_requests(meter, inverter, as_of), outbox_path)


def sensor_states_at(meter: DataFrame, inverter: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """The twelve sensor states of every site as of a time."""
    return reports.sensor_states(reports.energy_snapshot(meter, inverter, sites, as_of))


def run_sensor_refresh(spark: SparkSession, meter, inverter, sites, states_path: str, as_of) -> DataFrame:
    """Replace the published sensor states with those as of ``as_of``.

    The new states are staged first, then the published table is overwritten
    from the staged copy, so a failed refresh leaves the old states intact.
    """
    staged = scratch_path(spark, "sensor-states")
    sensor_states_at(meter, inverter, sites, as_of).write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(states_path)
    return spark.read.parquet(states_path)
