"""Histories per key: the last few values before a row, or before any time, of the same key.

Rows are numbered within their key by a distributed sort and cut into spans of equal length, so a
key with a third of all rows is spread over many tasks.  Every span also gets the last rows of the
one before it, which is all that its first rows look back on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order_stats import with_positions
from .sensors import asof_latest

SPAN = 10_000


def trailing_history(df: DataFrame, key: str, order: list[str], value: str, n: int, out: str,
                     inclusive: bool = False) -> DataFrame:
    """Add ``out``: array of ``value`` of the previous ``n`` rows of ``key`` in ``order``, oldest first.

    With ``inclusive``, the row itself is the last of them.  ``_place`` is the row's number within its key.
    """
    rows = with_positions(df, [key], order, "_place")
    span = F.floor(F.col("_place") / SPAN)
    leads = F.col("_place") % SPAN >= SPAN - n
    rows = rows.withColumn("_span", F.explode(F.when(leads, F.array(span, span + 1)).otherwise(F.array(span))))
    window = Window.partitionBy(key, "_span").orderBy("_place").rowsBetween(1 - n if inclusive else -n, 0 if inclusive else -1)
    return rows.withColumn(out, F.collect_list(value).over(window)).where(F.col("_span") == span).drop("_span")


def history_at(probes: DataFrame, events: DataFrame, key: str, time: str, order: list[str], value: str, n: int,
               width: int, out: str) -> DataFrame:
    """Add ``out`` to ``probes``: ``value`` of the last ``n`` events of ``key`` at or before the probe's ``time``, oldest first.

    ``order`` sorts the events and starts with ``time``; ``width`` is the length of the time buckets
    that probes and events meet in.  Without such events the array is empty.
    """
    known = trailing_history(events.select(*dict.fromkeys([key, value, *order])), key, order, value, n, "_history", inclusive=True)
    found = asof_latest(probes, known, key, time, ["_history"], ["_place"], width, prefix="_at_")
    empty = F.array().cast(known.schema["_history"].dataType)
    return found.withColumn(out, F.coalesce("_at__history", empty)).drop("_at__history", f"_at_{time}")
