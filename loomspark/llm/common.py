"""Helpers shared by the text operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.session import work_dir
from loomspark.sources.tables import read_table

BROADCAST_ROWS = 100_000


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def saved(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    This cuts the lineage: later steps reread files every executor can see.  Parquet holds up to 100
    rows before it looks at their size, and reads thousands at once; rows of megabytes therefore
    need ``file_rows``, the most that a file gets.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_stats(rows: DataFrame, stats: DataFrame, keys: list[str], how: str = "left",
               limit: int = BROADCAST_ROWS) -> DataFrame:
    """Null-safe join of ``rows`` with a table of one row per key.

    ``stats`` must be cheap to count (a written table).  Up to ``limit`` rows it is
    broadcast; beyond that the planner joins by shuffling, and splits skewed keys.
    """
    small = stats.select(*[F.col(k).alias(f"__key_{k}") for k in keys],
                         *[c for c in stats.columns if c not in keys])
    if stats.count() <= limit:
        small = F.broadcast(small)
    on = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(F.col(f"__key_{k}")) for k in keys])
    return rows.join(small, on, how).drop(*[f"__key_{k}" for k in keys])


def position_mask(n: Column) -> Column:
    """A 64-bit mask whose low zero bits can hold any position below ``n``."""
    bits = F.coalesce(F.length(F.bin(n.cast("long"))), F.lit(1)).cast("int")
    return F.coalesce(F.call_function("shiftleft", F.lit(-1).cast("long"), bits), F.lit(0).cast("long"))
