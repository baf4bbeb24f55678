"""Held-out interaction files enriched with training profiles as they arrive.

A stream–static join: each new file's valid rows meet the user and item
profiles computed once from training rows.  The file source records every
file it has read in the checkpoint, so a finished file, or a file delivered
again under the same name, is not read twice; the parquet file sink commits
each batch once, so a restart never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.shop import INTERACTION_COLUMNS, enrich, tidy
from ..session import checkpoint_root
from ..sources.schemas import SHOP_EVENTS

VALID_EVENTS = ["pageView", "addToCart", "buy"]


def start_enrich_stream(spark: SparkSession, landing: str, users: DataFrame, items: DataFrame, out: str,
                        checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Start enriching the parquet files in ``landing`` into the table ``out``."""
    source = (spark.readStream.schema(SHOP_EVENTS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d").parquet(landing))
    ev = tidy(source.where(F.col("userevent").isin(VALID_EVENTS)))
    rows = enrich(ev, users, items).select("source_file", *INTERACTION_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_enrich_events(spark: SparkSession, landing: str, users: DataFrame, items: DataFrame, out: str,
                         checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Run the stream over every file now in ``landing`` and return the table.

    The profiles are computed once, before the first file, and not again for every micro-batch.
    """
    checkpoint_root(spark)
    users, items = users.checkpoint(), items.checkpoint()
    start_enrich_stream(spark, landing, users, items, out, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(out)
