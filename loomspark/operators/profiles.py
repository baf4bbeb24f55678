"""Behaviour profiles of users and items from an interaction log.

The log has one row per event: user, item, category, brand, price, an event
kind and an epoch-seconds time.  Profiles are exact global aggregates; partial
aggregates merge by sums, minima, maxima and (sum, count) pairs, never by
averaging averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.order_stats import with_positions

EVENT_CODES = {"pageView": 1, "addToCart": 2, "buy": 3}


def event_code(col: str = "userevent"):
    """1, 2, 3 for view, cart, buy; null for any other spelling."""
    m = F.create_map(*[x for k, v in EVENT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(col)).cast("int")


def spread_stats(df: DataFrame, key: str, member: str, prefix: str) -> DataFrame:
    """Rows per (key, member), then min, max and mean of those counts per key."""
    per = df.groupBy(key, member).agg(F.count(F.lit(1)).alias("_c"))
    return per.groupBy(key).agg(F.min("_c").alias(f"min_{prefix}_events"),
                                F.max("_c").alias(f"max_{prefix}_events"),
                                F.avg("_c").alias(f"mean_{prefix}_events"))


def user_profiles(events: DataFrame, user: str = "user_id", item: str = "item_id",
                  category: str = "category", brand: str = "brand", price: str = "price",
                  ts: str = "event_time", missing: str = "missing") -> DataFrame:
    """Twelve features per user: events, mean price, first time, and the spread of
    the user's events over items, categories and brands (null read as 'missing').

    The three spreads come from one aggregate over an unpivoted (kind, value)
    log rather than three joins of the raw rows.
    """
    base = events.groupBy(user).agg(F.count(F.lit(1)).alias("n_events"),
                                    F.avg(price).alias("mean_price"),
                                    F.min(ts).alias("first_time"))
    kinds = events.select(user, F.col(item).alias("item"),
                          F.coalesce(F.col(category), F.lit(missing)).alias("category"),
                          F.coalesce(F.col(brand), F.lit(missing)).alias("brand"))
    long = kinds.unpivot([user], ["item", "category", "brand"], "kind", "value")
    per = long.groupBy(user, "kind", "value").agg(F.count(F.lit(1)).alias("_c"))
    stats = per.groupBy(user).pivot("kind", ["item", "category", "brand"]).agg(
        F.min("_c").alias("min"), F.max("_c").alias("max"), F.avg("_c").alias("mean"))
    cols = []
    for k in ["item", "category", "brand"]:
        cols += [F.col(f"{k}_min").alias(f"min_{k}_events"), F.col(f"{k}_max").alias(f"max_{k}_events"),
                 F.col(f"{k}_mean").alias(f"mean_{k}_events")]
    return base.join(stats.select(user, *cols), user)


def item_profiles(events: DataFrame, user: str = "user_id", item: str = "item_id",
                  ts: str = "event_time") -> DataFrame:
    """Five features per item: events, first time, min/max/mean events per user."""
    base = events.groupBy(item).agg(F.count(F.lit(1)).alias("n_events"), F.min(ts).alias("first_time"))
    return base.join(spread_stats(events, item, user, "user"), item)


def partial_profile(events: DataFrame, user: str, price: str, ts: str, file: str) -> DataFrame:
    """Mergeable per-user aggregates of one batch of files."""
    return events.groupBy(user).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(price).alias("n_priced"),
        F.sum(price).alias("price_sum"),
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
        F.count_distinct(file).alias("n_files"))


def merge_profiles(old: DataFrame, new: DataFrame, user: str) -> DataFrame:
    """Full outer merge of two partial profiles; a side missing yields the other.

    Counts and sums add, times take min or max, and the mean is recomputed from
    (sum, count), so folding batches in any order equals one pass.
    """
    a, b = old.alias("a"), new.alias("b")

    def add(c):
        return (F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)

    def add_nullable(c):
        return F.when(F.col(f"a.{c}").isNull(), F.col(f"b.{c}")).when(F.col(f"b.{c}").isNull(), F.col(f"a.{c}")) \
            .otherwise(F.col(f"a.{c}") + F.col(f"b.{c}")).alias(c)

    j = a.join(b, F.col(f"a.{user}") == F.col(f"b.{user}"), "full")
    return j.select(F.coalesce(F.col(f"a.{user}"), F.col(f"b.{user}")).alias(user),
                    add("n_events").cast("long"), add("n_priced").cast("long"), add_nullable("price_sum"),
                    F.least(F.col("a.first_time"), F.col("b.first_time")).alias("first_time"),
                    F.greatest(F.col("a.last_time"), F.col("b.last_time")).alias("last_time"),
                    add("n_files").cast("long"))


def finish_profile(p: DataFrame) -> DataFrame:
    return p.withColumn("mean_price", F.try_divide(F.col("price_sum"), F.col("n_priced").cast("double")))


def dense_ids(values: DataFrame, kind: str, value: str, name: str = "idx") -> DataFrame:
    """Distinct non-null values numbered 0..n-1 per kind in byte order.

    Numbering runs on the distributed positions, never on one task.
    """
    d = values.where(F.col(value).isNotNull()).select(kind, value).distinct()
    return with_positions(d, [kind], [value], name)


def activity_segment(n: str = "n_events"):
    c = F.col(n)
    return F.when(c <= 3, "light").when(c < 20, "medium").otherwise("heavy")


def model_segment(n: str = "n_events"):
    return F.when(F.col(n) < 20, "lt20").otherwise("ge20")
