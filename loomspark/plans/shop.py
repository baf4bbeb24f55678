"""Retail interaction log: ingestion, dictionaries, profiles and recommendations.

``shop_events`` holds one row per event as delivered in weekly files; files
named ``holdout-...`` are the held-out set, ``train-...`` the rest.  Only the
exact spellings pageView, addToCart and buy are valid events.
"""

from __future__ import annotations

import heapq
import os
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.order_stats import exact_quantiles, with_positions
from ..functions.time import epoch_seconds, fractional_days
from ..operators import profiles as P
from ..operators.factors import fit_factors
from ..operators.sampling import sample_rows
from ..operators.similarity import cosine_top_k
from ..session import ship_package, work_dir
from ..sources.schemas import SHOP_EVENTS
from ..sources.tables import read_table, table_path

VALID_EVENTS = ["pageView", "addToCart", "buy"]
EPOCH_MIN, EPOCH_MAX = 946684800, 4102444800
USER_FEATURES = ["n_events", "mean_price", "min_item_events", "max_item_events", "mean_item_events",
                 "min_category_events", "max_category_events", "mean_category_events",
                 "min_brand_events", "max_brand_events", "mean_brand_events"]
SHORTLIST_ROWS = 50_000  # items of a brand that one task compares
ITEM_FEATURES = ["n_events", "min_user_events", "max_user_events", "mean_user_events"]


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_events", SHOP_EVENTS)


def sample_interaction_files(spark: SparkSession, base: str, n: int = 100, out: str | None = None) -> DataFrame:
    """``n`` random rows of every delivered file, as delivered, also written as compressed text per file."""
    out = out or work_dir(spark, "file-samples")
    rows = sample_rows(raw_events(spark, base), "source_file", n)
    rows.write.parquet(os.path.join(out, "rows"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(out, "rows"))
    (rows.withColumn("file", F.col("source_file")).repartition("file").write.partitionBy("file")
     .csv(os.path.join(out, "text"), sep="|", header=True, compression="gzip"))
    return rows


def tidy(raw: DataFrame) -> DataFrame:
    """Raw columns under working names, with the event code, UTC time and sample."""
    return raw.select(
        F.col("uuid").alias("user_id"), F.col("sourceprodid").alias("item_id"),
        F.col("ontology").alias("category"), "brand", "price",
        F.col("userevent").alias("event"), P.event_code("userevent").alias("event_code"),
        epoch_seconds("clicked_epoch").alias("event_time"), "clicked_epoch", "source_file",
        F.when(F.col("source_file").startswith("holdout"), "holdout").otherwise("train").alias("sample"))


def valid_events(spark: SparkSession, base: str, sample: str | None = None) -> DataFrame:
    """Rows with an exactly spelled event, repeats kept, optionally one sample."""
    ev = tidy(raw_events(spark, base).where(F.col("userevent").isin(VALID_EVENTS)))
    return ev if sample is None else ev.where(F.col("sample") == sample)


# ------------------------------------------------------------------ ingestion

def validation_reason():
    """The first failing rule of a raw row, or null when it is valid."""
    uuid_ok = F.length(F.trim(F.col("uuid"))) > 0
    item_ok = F.length(F.trim(F.col("sourceprodid"))) > 0
    event_ok = F.col("userevent").isin(VALID_EVENTS)
    time_ok = F.col("clicked_epoch").between(EPOCH_MIN, EPOCH_MAX)
    return (F.when(~F.coalesce(uuid_ok, F.lit(False)), "empty_user")
             .when(~F.coalesce(item_ok, F.lit(False)), "empty_item")
             .when(~F.coalesce(event_ok, F.lit(False)), "unknown_event")
             .when(~F.coalesce(time_ok, F.lit(False)), "time_out_of_range"))


def ingest_interaction_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the raw files with a declared schema, validate every row, write the
    failures with their first failing rule to a quarantine, and write the
    distinct valid rows partitioned by sample.  Returns the clean table."""
    out = out or work_dir(spark, "ingest_interaction_files")
    raw = raw_events(spark, base).withColumn("reason", validation_reason())
    raw.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    clean = tidy(raw.where(F.col("reason").isNull()).drop("reason").distinct()).select(
        "user_id", "item_id", "category", "brand", "price", "event", "event_code", "event_time", "sample")
    clean.write.mode("overwrite").partitionBy("sample").parquet(os.path.join(out, "events"))
    return spark.read.parquet(os.path.join(out, "events")).select(
        "user_id", "item_id", "category", "brand", "price", "event", "event_code", "event_time", "sample")


def build_id_dictionaries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dense 0-based ids per kind for users, items, brands and categories of
    valid rows; one dictionary table per kind is written."""
    out = out or work_dir(spark, "build_id_dictionaries")
    ev = valid_events(spark, base)
    long = ev.select("user_id", "item_id", "brand", "category").unpivot(
        [], ["user_id", "item_id", "brand", "category"], "kind", "value")
    kinds = F.create_map(F.lit("user_id"), F.lit("user"), F.lit("item_id"), F.lit("item"),
                         F.lit("brand"), F.lit("brand"), F.lit("category"), F.lit("category"))
    long = long.select(F.element_at(kinds, F.col("kind")).alias("kind"), "value")
    ids = P.dense_ids(long, "kind", "value").select("kind", "value", F.col("idx").cast("long"))
    ids.write.mode("overwrite").partitionBy("kind").parquet(os.path.join(out, "dictionaries"))
    return spark.read.parquet(os.path.join(out, "dictionaries")).select("kind", "value", "idx")


# ------------------------------------------------------------------ profiles

def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per user from valid training rows: events, mean price, first time, and the
    spread of events over items, categories and brands."""
    return P.user_profiles(valid_events(spark, base, "train"))


def item_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per item from valid training rows: events, first time, min/max/mean per user."""
    return P.item_profiles(valid_events(spark, base, "train"))


def activity_segments(spark: SparkSession, base: str) -> DataFrame:
    """Light (<= 3), medium (4-19) or heavy (>= 20) by training events."""
    n = valid_events(spark, base, "train").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))
    return n.select("user_id", "n_events", P.activity_segment().alias("segment"),
                    P.model_segment().alias("model_segment"))


def merge_profile_batches(spark: SparkSession, base: str, state: str | None = None,
                          batch_files: int = 16) -> DataFrame:
    """Fold per-file partial aggregates into a profile table, batch by batch.

    Every batch writes a new version of the table and then records its files in
    the manifest; a rerun skips recorded files and resumes from the latest
    complete version, so a stop between the two steps never double counts
    (the unrecorded batch is redone from the previous version).
    """
    state = state or work_dir(spark, "merge_profile_batches")
    ev = valid_events(spark, base, "train")
    files = sorted(r["source_file"] for r in ev.select("source_file").distinct().collect())
    manifest = os.path.join(state, "manifest")
    done: set[str] = set()
    version = 0
    try:
        m = spark.read.parquet(manifest)
        done = {r["source_file"] for r in m.select("source_file").collect()}
        version = m.agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no batch has been recorded yet
            raise
    todo = [f for f in files if f not in done]
    for i in range(0, len(todo), batch_files):
        batch = todo[i:i + batch_files]
        part = P.partial_profile(ev.where(F.col("source_file").isin(batch)), "user_id", "price",
                                 "event_time", "source_file")
        merged = part if version == 0 else P.merge_profiles(
            spark.read.parquet(os.path.join(state, f"profiles/v{version}")), part, "user_id")
        version += 1
        merged.write.mode("overwrite").parquet(os.path.join(state, f"profiles/v{version}"))
        spark.createDataFrame([(f, version) for f in batch], "source_file string, version int") \
            .write.mode("append").parquet(manifest)
    final = spark.read.parquet(os.path.join(state, f"profiles/v{version}"))
    return P.finish_profile(final).select("user_id", "n_events", "n_priced", "price_sum", "mean_price",
                                          "first_time", "last_time", "n_files")


def cold_start_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every user seen in holdout files gets a profile; users unseen in training
    get the exact median of each training feature over all profiled users."""
    prof = user_profiles(spark, base).withColumn("_ft", F.unix_micros("first_time").cast("double"))
    feats = USER_FEATURES + ["_ft"]
    long = prof.select("user_id", *[F.col(c).cast("double").alias(c) for c in feats]).unpivot(
        ["user_id"], feats, "feature", "value")
    med = exact_quantiles(long, ["feature"], "value", {"median": 0.5}).groupBy().pivot("feature", feats) \
        .agg(F.first("median"))
    users = valid_events(spark, base, "holdout").select("user_id").distinct()
    known = users.join(prof, "user_id").select(
        "user_id", F.lit(False).alias("is_cold"), *[F.col(c).cast("double").alias(c) for c in feats])
    cold = users.join(prof, "user_id", "left_anti").join(F.broadcast(med), how="left").select(
        "user_id", F.lit(True).alias("is_cold"), *feats)
    out = known.unionByName(cold)
    return out.select("user_id", "is_cold", "n_events", "mean_price",
                      F.timestamp_micros(F.round("_ft").cast("long")).alias("first_time"),
                      *USER_FEATURES[2:])


def _with_profile(events: DataFrame, profiles: DataFrame, key: str, prefix: str, features: list[str]) -> DataFrame:
    """Events with the profile of their ``key``; recency in fractional days, negative values set to -1."""
    mine = profiles.select(key, *[F.col(c).alias(f"{prefix}_{c}") for c in features], F.col("first_time").alias("_first"))
    days = fractional_days(F.col("_first"), F.col("event_time"))
    return events.join(mine, key).withColumn(
        f"{prefix}_days_since_first", F.when(days < 0, F.lit(-1.0)).otherwise(days)).drop("_first")


def enrich(events: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Events with both profiles as numeric inputs.  Events without both profiles drop out."""
    return _with_profile(_with_profile(events, users, "user_id", "u", USER_FEATURES), items, "item_id", "i", ITEM_FEATURES)


INTERACTION_COLUMNS = (["user_id", "item_id", "event_time", "event_code", "price"]
                       + [f"u_{c}" for c in USER_FEATURES] + [f"i_{c}" for c in ITEM_FEATURES]
                       + ["u_days_since_first", "i_days_since_first"])


def interaction_features(spark: SparkSession, base: str) -> DataFrame:
    """Each valid holdout event (repeats kept) with its user's and item's training
    profiles as numeric model inputs."""
    train = valid_events(spark, base, "train")
    users, items = P.user_profiles(train), P.item_profiles(train)
    return enrich(valid_events(spark, base, "holdout"), users, items).select(*INTERACTION_COLUMNS)


# ------------------------------------------------------------------ membership and order

def collect_members(spark: SparkSession, base: str) -> DataFrame:
    """Distinct items (not for views), brands and categories per (user, event),
    and the distinct items seen with each brand, sorted in byte order."""
    ev = valid_events(spark, base, "train")
    long = ev.select("user_id", "event", F.when(F.col("event") != "pageView", F.col("item_id")).alias("item"),
                     "brand", "category").unpivot(["user_id", "event"], ["item", "brand", "category"],
                                                  "kind", "value")
    per_user = (long.where(F.col("value").isNotNull()).groupBy("user_id", "event", "kind")
                .agg(F.sort_array(F.collect_set("value")).alias("values")))
    brand_items = (ev.where(F.col("brand").isNotNull()).groupBy(F.col("brand").alias("user_id"))
                   .agg(F.sort_array(F.collect_set("item_id")).alias("values"))
                   .select("user_id", F.lit("all").alias("event"), F.lit("brand_items").alias("kind"), "values"))
    return per_user.unionByName(brand_items)


def sequence_positions(spark: SparkSession, base: str) -> DataFrame:
    """0-based position of each distinct valid event in its user's and its item's
    time-ordered history, numbered without gathering a user into one task."""
    ev = raw_events(spark, base).where(F.col("userevent").isin(VALID_EVENTS)).distinct()
    up = with_positions(ev, ["uuid"], ["clicked_epoch", "sourceprodid", "userevent", "source_file",
                                       F.col("price").asc_nulls_first(), "ontology", "brand"], "user_pos")
    both = with_positions(up, ["sourceprodid"], ["clicked_epoch", "uuid", "userevent", "source_file",
                                                 F.col("price").asc_nulls_first(), "ontology", "brand"], "item_pos")
    return both.select(F.col("uuid").alias("user_id"), F.col("sourceprodid").alias("item_id"),
                       F.col("userevent").alias("event"), epoch_seconds("clicked_epoch").alias("event_time"),
                       "source_file", F.col("user_pos").cast("long"), F.col("item_pos").cast("long"))


def value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per stored value of event, brand, category and file, with each
    column's exact distinct non-null count as the row ``__distinct__``."""
    cols = ["userevent", "brand", "ontology", "source_file"]
    long = raw_events(spark, base).select(*cols).unpivot([], cols, "column", "value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = counts.where(F.col("value").isNotNull()).groupBy("column").agg(
        F.count(F.lit(1)).alias("n")).select("column", F.lit("__distinct__").alias("value"), "n")
    return counts.unionByName(distinct)


def price_summary_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Price count, mean, sample std, min, exact quartiles and max per stored event value."""
    raw = raw_events(spark, base).select("userevent", "price")
    agg = raw.groupBy("userevent").agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                                       F.stddev_samp("price").alias("std"), F.min("price").alias("min"),
                                       F.max("price").alias("max"))
    q = exact_quantiles(raw, ["userevent"], "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    a, b = agg.alias("a"), q.alias("b")
    j = a.join(b, a["userevent"].eqNullSafe(b["userevent"]), "left")
    return j.select("a.userevent", "a.n", "a.mean", "a.std", "a.min", "b.p25", "b.p50", "b.p75", "a.max")


# ------------------------------------------------------------------ candidates

def event_names():
    """Event code to its spelling: 1 pageView, 2 addToCart, 3 buy."""
    return F.create_map(F.lit(1), F.lit("pageView"), F.lit(2), F.lit("addToCart"), F.lit(3), F.lit("buy"))


def history_candidates(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """For light users (< 20 training events): their brands ranked by best event
    (buy, cart, view), then the latest time at that level, then name; top k."""
    train = valid_events(spark, base, "train")
    light = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < 20).select("user_id")
    best = (train.where(F.col("brand").isNotNull()).join(light, "user_id")
            .groupBy("user_id", "brand").agg(F.max(F.struct("event_code", "clicked_epoch")).alias("_b")))
    w = Window.partitionBy("user_id").orderBy(F.col("_b.event_code").desc(), F.col("_b.clicked_epoch").desc(),
                                              F.col("brand").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), "brand",
                         F.element_at(event_names(), F.col("_b.event_code")).alias("best_event"))


def snapshot_rows(users: DataFrame, items: DataFrame, segments: DataFrame) -> DataFrame:
    """Profiles as (key, feature, value text, shard) rows for a key-value store."""
    def long(df, kind, id_col, seg):
        feats = [c for c in df.columns if c != id_col]
        text = [F.coalesce(
            (F.unix_seconds(F.col(c)).cast("string") if dict(df.dtypes)[c] == "timestamp"
             else F.col(c).cast("string")), F.lit("")).alias(c) for c in feats]
        d = df.select(F.col(id_col).alias("id"), seg.alias("segment"), *text)
        return d.unpivot(["id", "segment"], feats, "feature", "value").withColumn("kind", F.lit(kind))
    u = users.join(segments.select("user_id", "model_segment"), "user_id", "left")
    rows = long(u.drop("model_segment"), "user", "user_id", F.lit(None)).drop("segment") \
        .join(segments.select(F.col("user_id").alias("id"), F.col("model_segment").alias("segment")), "id", "left") \
        .unionByName(long(items, "item", "item_id", F.lit("all")))
    ids = P.dense_ids(rows.select("kind", "id"), "kind", "id", "_idx")
    return (rows.join(ids, ["kind", "id"])
                .select(F.concat_ws("::", "kind", F.coalesce("segment", F.lit("")), "id").alias("key"),
                        "feature", "value", F.floor(F.col("_idx") / 10000).cast("long").alias("shard"), "kind"))


def publish_snapshot(df: DataFrame, root: str, version: str) -> str:
    """Write a snapshot version partitioned by kind and shard.  Readers take the
    newest version with a commit marker, so a new snapshot replaces the old one
    at once and a failed write is never seen."""
    path = os.path.join(root, f"version={version}")
    df.write.mode("overwrite").partitionBy("kind", "shard").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in fs.listStatus(p)
                      if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return spark.read.parquet(os.path.join(root, versions[-1]))


def export_feature_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish user and item profiles as a key-value snapshot sharded by id."""
    import time
    root = root or work_dir(spark, "export_feature_snapshot")
    train = valid_events(spark, base, "train")
    rows = snapshot_rows(P.user_profiles(train), P.item_profiles(train), activity_segments(spark, base))
    publish_snapshot(rows, root, time.strftime("%Y%m%d%H%M%S"))
    return latest_snapshot(spark, root).select("key", "feature", "value", F.col("shard").cast("long"))


# ------------------------------------------------------------------ embeddings and models

def _brand_interactions(spark: SparkSession, base: str) -> DataFrame:
    train = valid_events(spark, base, "train").where(F.col("brand").isNotNull())
    return train.groupBy("user_id", "brand").agg(F.count(F.lit(1)).alias("n"))


def learn_embeddings(spark: SparkSession, base: str, max_rank: int = 150, out: str | None = None) -> DataFrame:
    """User and brand vectors from implicit-feedback ALS on training
    (user, brand) event counts; rank min(max_rank, (brands + 1) // 2).
    Returns heavy users' and all brands' vectors as (kind, id, vector)."""
    from pyspark.ml.recommendation import ALS
    out = out or work_dir(spark, "learn_embeddings")
    inter = _brand_interactions(spark, base).checkpoint()  # read three times, and smaller than the events
    ids = P.dense_ids(inter.select(F.lit("user").alias("kind"), F.col("user_id").alias("value"))
                      .unionByName(inter.select(F.lit("brand").alias("kind"), F.col("brand").alias("value"))),
                      "kind", "value")
    users = ids.where(F.col("kind") == "user").select(F.col("value").alias("user_id"), F.col("idx").cast("int").alias("u"))
    brands = ids.where(F.col("kind") == "brand").select(F.col("value").alias("brand"), F.col("idx").cast("int").alias("b"))
    data = inter.join(users, "user_id").join(brands, "brand").checkpoint()
    n_brands = brands.count()
    rank = max(1, min(max_rank, (n_brands + 1) // 2))
    als = ALS(rank=rank, implicitPrefs=True, userCol="u", itemCol="b", ratingCol="n", seed=42,
              maxIter=10, regParam=0.1, alpha=1.0, coldStartStrategy="drop")
    model = fit_factors(als, data, os.path.join(out, "als"))
    heavy = activity_segments(spark, base).where(F.col("model_segment") == "ge20").select("user_id")
    uv = model.userFactors.join(users, F.col("id") == F.col("u")).join(heavy, "user_id") \
        .select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("features").alias("vector"))
    bv = model.itemFactors.join(brands, F.col("id") == F.col("b")) \
        .select(F.lit("brand").alias("kind"), F.col("brand").alias("id"), F.col("features").alias("vector"))
    res = uv.unionByName(bv)
    res.write.mode("overwrite").parquet(os.path.join(out, "vectors"))
    return spark.read.parquet(os.path.join(out, "vectors"))


def embedding_candidates(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """For heavy users, the k brands whose vectors are nearest by cosine."""
    vecs = learn_embeddings(spark, base)
    brands = vecs.where(F.col("kind") == "brand").select(F.col("id").alias("brand"), "vector")
    bid = P.dense_ids(brands.select(F.lit("b").alias("kind"), F.col("brand").alias("value")), "kind", "value") \
        .select(F.col("value").alias("brand"), F.col("idx").alias("bidx"))
    corpus = brands.join(bid, "brand")
    users = vecs.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), "vector")
    top = cosine_top_k(users, corpus, "user_id", "bidx", "vector", k)
    return top.join(bid, "bidx").select("user_id", F.col("rank").cast("int"), "brand", "score")


PROPENSITY_FEATURES = (["price"] + [f"u_{c}" for c in USER_FEATURES] + [f"i_{c}" for c in ITEM_FEATURES]
                       + ["u_days_since_first", "i_days_since_first"])


def _assemble(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features", handleInvalid="keep") \
        .transform(df.na.fill(0.0, subset=PROPENSITY_FEATURES))


def fit_segment_models(spark: SparkSession, base: str, out: str) -> dict:
    """One multinomial logistic regression per model segment, trained on the
    enriched training rows only, and saved."""
    from pyspark.ml.classification import LogisticRegression
    train = valid_events(spark, base, "train")
    users, items = P.user_profiles(train), P.item_profiles(train)
    seg = activity_segments(spark, base).select("user_id", "model_segment")
    rows = enrich(train, users, items).join(seg, "user_id")
    rows = _assemble(rows).select("model_segment", "features", (F.col("event_code") - 1).cast("double").alias("label")).checkpoint()
    models = {}
    for s in ["lt20", "ge20"]:
        part = rows.where(F.col("model_segment") == s)
        if part.limit(1).count() == 0:
            continue
        lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.001)
        m = lr.fit(part)
        m.write().overwrite().save(os.path.join(out, f"model_{s}"))
        models[s] = m
    return models


def _score(models: dict, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    parts = []
    for s, m in models.items():
        p = vector_to_array(F.col("probability"))
        parts.append(m.transform(_assemble(rows.where(F.col("model_segment") == s)))
                     .withColumn("_p", p).drop("features", "rawPrediction", "probability", "prediction"))
    scored = reduce(DataFrame.unionByName, parts)
    return scored.select("*", F.col("_p")[0].alias("p_view"), F.col("_p")[1].alias("p_cart"),
                         F.col("_p")[2].alias("p_buy")).drop("_p")


def _undominated(n: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("view", "ascending"), ("cart", "ascending"), ("item_id", "ascending")])
        least, kept = [], []  # the n smallest values of cart so far, negated
        for i, cart in enumerate(table["cart"].to_pylist()):
            if len(least) < n:
                heapq.heappush(least, -cart)
            elif cart < -least[0]:
                heapq.heapreplace(least, -cart)
            else:
                continue
            kept.append(i)
        return table.take(pa.array(kept, pa.int64()))
    return run


def shortlist(models: dict, stock: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``stock`` (brand, item, price, time) per model segment, without items that cannot be among a user's ``n`` likeliest.

    In the models an item adds the same amount to the log odds of view against buy, and of cart against
    buy, for every user.  An item drops out if ``n`` others of its brand are at least as good in both,
    so what is left to score per user hardly grows with the number of items.
    """
    ship_package(stock.sparkSession)
    names = [c for c in PROPENSITY_FEATURES if not c.startswith("u_")]
    rows = _with_profile(stock, items, "item_id", "i", ITEM_FEATURES).na.fill(0.0, subset=names)
    parts = []
    for segment, model in models.items():
        view, cart, buy = (dict(zip(PROPENSITY_FEATURES, row.tolist())) for row in model.coefficientMatrix.toArray())
        odds = lambda other: reduce(lambda a, b: a + b, [F.col(c) * F.lit(other[c] - buy[c]) for c in names])
        parts.append(rows.select(F.lit(segment).alias("model_segment"), "brand", "item_id", odds(view).alias("view"), odds(cart).alias("cart")))
    rated = reduce(DataFrame.unionByName, parts)
    schema = "model_segment string, brand string, item_id string, view double, cart double"
    dealt = F.pmod(F.xxhash64("item_id"), F.col("parts"))
    sizes = stock.groupBy("brand").agg(F.ceil(F.count(F.lit(1)) / SHORTLIST_ROWS).alias("parts"))
    some = rated.join(sizes, "brand").groupBy("model_segment", "brand", dealt.alias("part")).applyInArrow(_undominated(n), schema + ", parts long")
    best = some.drop("parts").groupBy("model_segment", "brand").applyInArrow(_undominated(n), schema)
    return stock.join(best.select("model_segment", "brand", "item_id"), ["brand", "item_id"])


def segment_propensity(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """P(view, cart, buy) of every enriched holdout event, by its user's segment model."""
    out = out or work_dir(spark, "segment_propensity")
    models = fit_segment_models(spark, base, out)
    seg = activity_segments(spark, base).select("user_id", "model_segment")
    rows = interaction_features(spark, base).join(seg, "user_id")
    return _score(models, rows).select("user_id", "item_id", "event_time",
                                       F.col("model_segment").alias("segment"), "p_view", "p_cart", "p_buy")


def recommend_items(spark: SparkSession, base: str, n: int = 10, out: str | None = None) -> DataFrame:
    """Ten items per trained user: the segment picks candidate brands (own
    history for light users, nearest brand vectors for heavy users), their items
    are scored with features as of the latest time in the log, and the top n by
    P(buy) are kept.  Items already bought are not excluded."""
    out = out or work_dir(spark, "recommend_items")
    train = valid_events(spark, base, "train")
    users, items = P.user_profiles(train), P.item_profiles(train)
    seg = activity_segments(spark, base).select("user_id", "model_segment")
    light = history_candidates(spark, base).select("user_id", "brand")
    heavy = embedding_candidates(spark, base).select("user_id", "brand")
    cands = light.unionByName(heavy).distinct()
    brand_items = train.where(F.col("brand").isNotNull()).groupBy("brand", "item_id").agg(
        F.max_by("price", "clicked_epoch").alias("price"))
    now = raw_events(spark, base).agg(F.max("clicked_epoch")).first()[0]
    models = fit_segment_models(spark, base, out)
    stock = shortlist(models, brand_items.withColumn("event_time", epoch_seconds(F.lit(now))), items, n)
    scored = _score(models, enrich(cands.join(seg, "user_id").join(stock, ["brand", "model_segment"]), users, items))
    w = Window.partitionBy("user_id").orderBy(F.col("p_buy").desc(), F.col("item_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                  .select("user_id", F.col("rank").cast("int"), "item_id", "brand",
                          F.col("model_segment").alias("segment"), "p_buy"))
