"""Continuous meter decode from serial text, carrying unfinished telegrams between batches.

Each micro-batch runs the batch operators over its chunks, with the text that
earlier ones left open put before them.  That text is the only state: for each
site the last line and what counts of an open telegram, whatever the history.
No site's text has to be read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.operators import telegrams as tg
from sunledger.plans.ingest import staged
from sunledger.sources.schemas import METER_COLUMNS

FIRST = -(1 << 62)


def decode_chunks(spark: SparkSession, chunks: DataFrame, batch_id: int, open_text_path: str, header: str = tg.DEFAULT_HEADER) -> DataFrame:
    """Meter rows of the telegrams that one micro-batch completes, one each.

    The open texts are kept under the batch, in one of two folders, so a replayed
    batch starts from what the batch before had left.
    """
    chunks = chunks.select("site_id", "seq", "text")
    if batch_id:
        before = spark.read.schema("site_id long, text string").parquet(f"{open_text_path}/{(batch_id - 1) % 2}")
        chunks = before.select("site_id", F.lit(FIRST).alias("seq"), "text").unionByName(chunks)
    chunks = staged(spark, chunks, "serial-text")
    tg.open_text(chunks, header).write.mode("overwrite").parquet(f"{open_text_path}/{batch_id % 2}")
    return tg.pivot_meter(tg.assemble_telegrams(chunks, header))


def start_telegrams(spark: SparkSession, chunks_stream: DataFrame, output_path: str, checkpoint_path: str, header: str = tg.DEFAULT_HEADER,
                    available_now: bool = True) -> StreamingQuery:
    """Run the stream into a Parquet folder with one meter row per completed telegram.

    Rows are stored under their batch, so a batch that a restart replays replaces
    its own.  Open texts are kept beside the checkpoint.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = decode_chunks(spark, batch, batch_id, f"{checkpoint_path}-open-text", header)
        rows.select(*METER_COLUMNS).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    w = chunks_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


STREAM_TELEGRAMS_SQL = f"SELECT {', '.join(METER_COLUMNS)} FROM ({tg.PIVOT_METER_SQL})"
