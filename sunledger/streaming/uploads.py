"""Daily upload forms kept current while captures stream in.

Datagrams and serial text form one stream, so that one writer stores readings and
forms.  Each micro-batch appends its new readings and renders the forms of the days
that its readings touch.  Forms are stored under their batch: a replay replaces its
own, and the latest batch's form of a day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.plans import corrections, export, ingest
from sunledger.plans.reports import daily_output
from sunledger.sources import schemas
from sunledger.streaming.ingest import store_frames
from sunledger.streaming.telegrams import decode_chunks

FORMS_SCHEMA = "site_id long, batch_no long, body string, kind string, batch_id long"


def start_daily_uploads(
    spark: SparkSession,
    frames_stream: DataFrame,
    chunks_stream: DataFrame,
    meter: DataFrame,
    inverter: DataFrame,
    folder: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``folder`` gets the new readings, the quarantine and the outbox.

    ``meter`` and ``inverter`` are the readings stored so far.  The first batch
    renders the forms of all their days.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = ingest.staged(spark, batch, "captures")
        frames = batch.filter("frame is not null").select(*schemas.FRAMES.names)
        read = store_frames(spark, frames, batch_id, f"{folder}/inverter", f"{folder}/quarantine", inverter)

        rows = decode_chunks(spark, batch.filter("text is not null"), batch_id, f"{checkpoint_path}-open-text")
        rows = ingest.staged(spark, rows.filter("sample is not null"), "meter-rows")
        present = ingest.present_keys(spark, f"{folder}/meter", schemas.METER, meter)
        new = ingest.new_keys_only(rows, present, ["telegram_no"], prune_days=True)
        ingest.append_rows(spark, new.select(*schemas.METER_COLUMNS), f"{folder}/meter")

        all_meter = meter.unionByName(spark.read.schema(schemas.METER).parquet(f"{folder}/meter"))
        all_inverter = inverter.unionByName(spark.read.schema(schemas.INVERTER).parquet(f"{folder}/inverter"))
        if batch_id:
            # Readings that a replay finds stored already count too: their forms may not have been written.
            forms = corrections.forms_of_days(all_meter, all_inverter, corrections.touched_days(rows, read))
        else:
            forms = export.daily_forms(daily_output(all_meter, all_inverter))
        forms = forms.select("site_id", F.date_format("day", "yyyyMMdd").cast("long").alias("batch_no"), "body")
        forms.write.mode("overwrite").parquet(f"{folder}/outbox/kind={export.OUTPUT_KIND}/batch_id={batch_id}")

    captures = frames_stream.unionByName(chunks_stream, allowMissingColumns=True)
    w = captures.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The latest upload form of every site and day."""
    stored = spark.read.schema(FORMS_SCHEMA).parquet(f"{folder}/outbox")
    return stored.groupBy("site_id", "kind", "batch_no").agg(F.max_by("body", "batch_id").alias("body"))
