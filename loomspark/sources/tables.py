"""Table access by name below a base folder, and small literal helpers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read ``<base>/<name>.parquet``; with ``schema`` no inference takes place."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def scalar(df: DataFrame, expr: Column):
    """One aggregate value; the only thing that reaches the driver."""
    return df.select(expr.alias("v")).first()["v"]


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the Python process zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
