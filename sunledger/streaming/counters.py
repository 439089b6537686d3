"""Live per-site, per-day minimum and maximum of each meter counter.

A watermarked aggregation over one-day event-time windows: Spark keeps one
state row per site and open day, emits the rows a batch changed (update
mode), and drops a day's state once the watermark passes it.  Each update
replaces that site-day's row in the counters table.  Readings arriving
after the watermark (later than ``lateness`` behind the newest reading) may
be ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.sources.schemas import METER_COUNTERS
from sunledger.sources.sinks import replace_rows

_SHORT = {"kwh_in_1": "in_1", "kwh_in_2": "in_2", "kwh_out_1": "out_1", "kwh_out_2": "out_2"}
COUNTER_COLUMNS = ["site_id", "day"] + [f"{p}_{_SHORT[c]}" for c in METER_COUNTERS for p in ("min", "max")]


def daily_counter_updates(meter_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming per-(site, day) counter extremes.

    Watermarks need a zoned timestamp, so the wall-clock ``sample`` is read
    as UTC for event time; with the session in UTC the one-day windows are
    exactly the calendar days of ``sample``.
    """
    s = meter_stream.withColumn("_ts", F.col("sample").cast("timestamp")).withWatermark("_ts", lateness)
    aggs = []
    for c in METER_COUNTERS:
        aggs += [F.min(c).alias(f"min_{_SHORT[c]}"), F.max(c).alias(f"max_{_SHORT[c]}")]
    g = s.groupBy("site_id", F.window("_ts", "1 day")).agg(*aggs)
    return g.select("site_id", F.to_date(F.col("window.start")).alias("day"), *COUNTER_COLUMNS[2:])


def start_daily_counters(
    spark: SparkSession, meter_stream: DataFrame, table_path: str, checkpoint_path: str, lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Run the aggregation; each batch's updated site-days replace their rows in ``table_path``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        replace_rows(spark, batch.select(*COUNTER_COLUMNS), table_path, ["site_id", "day"], "day")

    w = daily_counter_updates(meter_stream, lateness).writeStream.outputMode("update").foreachBatch(process)
    w = w.option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


STREAM_DAILY_COUNTERS_SQL = """
SELECT site_id, CAST(sample AS DATE) AS day,
       min(kwh_in_1) AS min_in_1, max(kwh_in_1) AS max_in_1, min(kwh_in_2) AS min_in_2, max(kwh_in_2) AS max_in_2,
       min(kwh_out_1) AS min_out_1, max(kwh_out_1) AS max_out_1, min(kwh_out_2) AS min_out_2, max(kwh_out_2) AS max_out_2
FROM meter GROUP BY 1, 2
"""
