"""Account disengagement: labels, features, encoders, model and evaluation.

Tables: ``card_txns`` (one row per transaction), ``members`` (one row per
account holder) and ``notices`` (notifications sent).  The observation time is
the latest transaction minus a horizon of calendar months; everything used as a
feature is cut at it, and the label looks only after it.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import unit_hash
from ..functions.order_stats import exact_quantiles, with_positions, iqr_bounds
from ..functions.time import days_between, shift_months, whole_months
from ..operators import encoders as E
from ..operators.evaluation import best_cutoff as pick_cutoff
from ..operators.evaluation import log_loss, roc_auc as auc_table, threshold_sweep as sweep_table
from ..operators.features import amount_features, category_features as category_long, recency, \
    safe_ratio, to_long, pivot_wide
from ..operators.labels import activity_stats, engagement_label, monthly_counts
from ..session import work_dir
from ..sources.tables import read_table

SEED = 42
HORIZON_MONTHS = 3
MIN_HISTORY_DAYS = 30
VAL_FRACTION = 0.3
FOLDS = 5
CATEGORIES = ["transactions_type", "transactions_state", "direction",
              "ea_cardholderpresence", "ea_merchant_country"]
KEY = "user_id"


# ------------------------------------------------------------------ inputs

def _txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_txns")


def observation_literal(txns: DataFrame, months: int):
    """Latest ``created_date`` moved back ``months`` calendar months, as a literal.

    One scalar reaches the driver; as a literal it lets the cut-off filter reach
    the Parquet scan.
    """
    text = txns.select(F.date_format(shift_months(F.max("created_date"), -months),
                                     "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("o")).first()["o"]
    return F.lit(text).cast("timestamp_ntz")


def _completed(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("transactions_state") == "COMPLETED").select(
        KEY, "transaction_id", "created_date", "amount_usd")


def _eligible(members: DataFrame, obs) -> DataFrame:
    """Members whose account is at least ``MIN_HISTORY_DAYS`` whole days old at ``obs``."""
    return members.where(days_between(F.col("created_date"), obs) >= MIN_HISTORY_DAYS).select(KEY)


# ------------------------------------------------------------------ labels

def monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per member: monthly completed-transaction counts up to the observation time,
    summarised as months, mean, sample std, exact quartiles and IQR bounds."""
    tx = _txns(spark, base)
    obs = observation_literal(tx, HORIZON_MONTHS)
    ev = _completed(tx).where(F.col("created_date") <= obs)
    monthly = monthly_counts(ev, KEY, "created_date", "transaction_id", F.lit(True))
    return activity_stats(monthly, KEY)


def disengagement_label(spark: SparkSession, base: str, months: int = HORIZON_MONTHS) -> DataFrame:
    """Label 1 when a member's mean monthly activity after the observation time
    is below the lower IQR bound of their monthly activity before it."""
    tx = _txns(spark, base)
    obs = observation_literal(tx, months)
    ev = _completed(tx).withColumn("obs", obs)
    lab = engagement_label(ev, KEY, "created_date", "transaction_id", "obs")
    members = read_table(spark, base, "members")
    return (lab.join(_eligible(members, obs), KEY)
               .select(KEY, obs.cast("timestamp").alias("obs_time"), F.col("mean").alias("before_mean"),
                       "low", "after_mean", "label"))


def label_window_sweep(spark: SparkSession, base: str, horizons=range(1, 7)) -> DataFrame:
    """The label for each horizon in one pass: rows are tagged with every
    horizon's observation time and aggregated with the horizon as a group key."""
    tx = _txns(spark, base)
    horizons = list(horizons)
    obs_map = F.create_map(*[x for m in horizons for x in (F.lit(m), observation_literal(tx, m))])
    months = F.explode(F.array(*[F.lit(m) for m in horizons])).alias("months")
    ev = _completed(tx).select("*", months).withColumn("obs", F.element_at(obs_map, F.col("months")))
    lab = engagement_label(ev, KEY, "created_date", "transaction_id", "obs", by=["months"])
    members = read_table(spark, base, "members").select(KEY, "created_date", months) \
        .withColumn("obs", F.element_at(obs_map, F.col("months")))
    eligible = members.where(days_between(F.col("created_date"), F.col("obs")) >= MIN_HISTORY_DAYS) \
        .select("months", KEY)
    counts = (lab.join(eligible, ["months", KEY])
                 .groupBy("months").agg(F.count(F.lit(1)).alias("eligible"),
                                        F.sum("label").cast("long").alias("positives")))
    grid = (spark.createDataFrame([(m,) for m in horizons], "months int")
            .withColumn("obs_time", F.element_at(obs_map, F.col("months")).cast("timestamp")))
    out = grid.join(counts, "months", "left").select(
        F.col("months").cast("int"), "obs_time",
        F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))
    return out.withColumn("rate", F.try_divide(F.col("positives"), F.col("eligible").cast("double")))


def label_persistence(spark: SparkSession, base: str, short: int = 3, long: int = 6) -> DataFrame:
    """Share of members positive over the short window who are also positive over
    the long one; both windows start at latest - ``long`` months."""
    tx = _txns(spark, base)
    obs = observation_literal(tx, long)
    until = shift_months(obs, short)
    window = F.explode(F.array(F.lit("long"), F.lit("short"))).alias("window")
    ev = (_completed(tx).select("*", window).withColumn("obs", obs)
          .withColumn("until", F.when(F.col("window") == "short", until)))
    after_keep = (F.col("created_date") > F.col("obs")) & (
        F.col("until").isNull() | (F.col("created_date") <= F.col("until")))
    before = activity_stats(monthly_counts(ev.where(F.col("window") == "long"), KEY, "created_date",
                                           "transaction_id", F.col("created_date") <= F.col("obs")), KEY)
    after = (monthly_counts(ev, KEY, "created_date", "transaction_id", after_keep, ["window"])
             .groupBy(KEY).pivot("window", ["long", "short"]).agg(F.avg("n")))
    members = read_table(spark, base, "members")
    lab = (before.join(_eligible(members, obs), KEY).join(after, KEY, "left")
           .select(KEY,
                   (F.coalesce("short", F.lit(0.0)) < F.col("low")).alias("_s"),
                   (F.coalesce("long", F.lit(0.0)) < F.col("low")).alias("_l")))
    out = lab.agg(F.count_if(F.col("_s")).alias("short_positives"),
                  F.count_if(F.col("_s") & F.col("_l")).alias("both_positives"))
    return out.withColumn("persistence",
                          F.try_divide(F.col("both_positives"), F.col("short_positives").cast("double")))


# ------------------------------------------------------------------ features

def transaction_features(spark: SparkSession, base: str, months: int = HORIZON_MONTHS) -> DataFrame:
    """Per member, over completed transactions up to the observation time:
    amount statistics, latest amount and its ratios, recency and frequency."""
    tx = _txns(spark, base)
    obs = observation_literal(tx, months)
    ev = _completed(tx).where(F.col("created_date") <= obs)
    amt = amount_features(ev, KEY, "created_date", "transaction_id", "amount_usd")
    rec = recency(ev, KEY, "created_date", obs)
    j = amt.join(rec, KEY)
    return j.select(
        KEY, F.col("n_txn").cast("long"), "amt_min", "amt_max", "amt_mean", "amt_median", "amt_std",
        "amt_last", "amt_mode", "days_since_last", "days_since_first",
        safe_ratio(F.col("amt_last"), F.col("amt_mean")).alias("last_over_mean"),
        safe_ratio(F.col("amt_last"), F.col("amt_median")).alias("last_over_median"),
        safe_ratio(F.col("amt_last"), F.col("amt_max")).alias("last_over_max"))


def category_features(spark: SparkSession, base: str) -> DataFrame:
    """Per (member, category, value) up to the observation time, all states:
    distinct transactions, amount sum/mean/max and days since the latest."""
    tx = _txns(spark, base)
    obs = observation_literal(tx, HORIZON_MONTHS)
    ev = tx.where(F.col("created_date") <= obs)
    return category_long(ev, KEY, "created_date", "transaction_id", "amount_usd", CATEGORIES, obs)


def category_features_wide(spark: SparkSession, base: str) -> DataFrame:
    """The same features pivoted to ``<category>_<value>_<stat>`` columns, with the
    value list frozen from the data first."""
    long = category_features(spark, base).withColumn(
        "cv", F.concat_ws("_", "category", "value"))
    names = sorted(r["cv"] for r in long.select("cv").distinct().collect())
    stats = ["n_txn", "amt_sum", "amt_mean", "amt_max", "days_since_last"]
    return long.groupBy(KEY).pivot("cv", names).agg(*[F.first(s).alias(s) for s in stats])


def notification_features(spark: SparkSession, base: str, months: int = HORIZON_MONTHS) -> DataFrame:
    """Per member, notifications up to the observation time: counts by channel
    and status (a repeated identical row counts once) and recency."""
    obs = observation_literal(_txns(spark, base), months)
    nt = read_table(spark, base, "notices").where(F.col("created_date") <= obs)
    ts = F.col("created_date")

    def n_if(cond):
        return F.count_distinct(F.when(cond, ts)).alias

    agg = nt.groupBy(KEY).agg(
        F.count_distinct(ts).alias("n_notices"),
        n_if(F.col("status") == "SENT")("n_sent"),
        n_if(F.col("status") == "FAILED")("n_failed"),
        n_if(F.col("channel") == "PUSH")("n_push"),
        n_if(F.col("channel") == "EMAIL")("n_email"),
        n_if(F.col("channel") == "SMS")("n_sms"),
        F.max(ts).alias("_last"), F.min(ts).alias("_first"))
    return agg.select(KEY, *[F.col(c).cast("long") for c in
                             ["n_notices", "n_sent", "n_failed", "n_push", "n_email", "n_sms"]],
                      days_between(F.col("_last"), obs).alias("days_since_last"),
                      days_between(F.col("_first"), obs).alias("days_since_first"))


def member_attributes(spark: SparkSession, base: str, min_city: int = 20, months: int = HORIZON_MONTHS) -> DataFrame:
    """Member attributes cleaned for modelling: impossible birth years nulled,
    age and tenure at the observation time, tidy city and pooled rare cities."""
    obs = observation_literal(_txns(spark, base), months)
    m = read_table(spark, base, "members")
    year = F.year(obs)
    by = F.when((F.col("birth_year") >= 1900) & (F.col("birth_year") <= year), F.col("birth_year"))
    m = m.select(KEY, by.cast("long").alias("birth_year"),
                 (year - by).cast("long").alias("age"),
                 whole_months(F.col("created_date"), obs).alias("tenure_months"),
                 F.lower(F.trim(F.col("city"))).alias("city_clean"),
                 "plan", "country",
                 F.coalesce("attributes_notifications_marketing_push", F.lit(-99)).cast("int").alias("push"),
                 F.coalesce("attributes_notifications_marketing_email", F.lit(-99)).cast("int").alias("email"))
    common = (m.where(F.col("city_clean").isNotNull()).groupBy("city_clean").count()
               .where(F.col("count") >= min_city).select("city_clean", F.lit(True).alias("_ok")))
    m = m.join(common, "city_clean", "left").withColumn(
        "city_pooled", F.when(F.col("_ok"), F.col("city_clean")).otherwise(F.lit("others")))
    return m.select(KEY, "birth_year", "age", "tenure_months", "city_clean", "city_pooled",
                    "plan", "country", "push", "email")


def activity_span(spark: SparkSession, base: str) -> DataFrame:
    """Per account in the transaction log: first and last time, row count, count
    of failed or declined rows, and whether the account is a known member."""
    tx = _txns(spark, base)
    agg = tx.groupBy(KEY).agg(
        F.min("created_date").cast("timestamp").alias("first_time"),
        F.max("created_date").cast("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("n_txn"),
        F.count_if(F.col("transactions_state").isin("DECLINED", "FAILED")).alias("n_bad"))
    known = read_table(spark, base, "members").select(KEY, F.lit(True).alias("_k"))
    return agg.join(known, KEY, "left").select(
        KEY, "first_time", "last_time", "n_txn", "n_bad", F.coalesce("_k", F.lit(False)).alias("known"))


# ------------------------------------------------------------------ training table

def attach_features(spark: SparkSession, base: str, rows: DataFrame, months: int) -> DataFrame:
    """``rows`` with all features of their members, as known ``months`` months before the latest transaction."""
    attrs = member_attributes(spark, base, months=months).drop("birth_year")
    tf = transaction_features(spark, base, months)
    tf = tf.select(KEY, *[F.col(c).alias(f"t_{c}") for c in tf.columns if c != KEY])
    nf = notification_features(spark, base, months)
    nf = nf.select(KEY, *[F.col(c).alias(f"n_{c}") for c in nf.columns if c != KEY])
    return rows.join(attrs, KEY, "left").join(tf, KEY, "left").join(nf, KEY, "left")


def build_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Label, member attributes, ``t_`` transaction and ``n_`` notification
    features, and a seeded dev/val tag by hash of the member id."""
    lab = disengagement_label(spark, base).select(KEY, "label", "obs_time")
    return E.holdout_split(attach_features(spark, base, lab, HORIZON_MONTHS), KEY, VAL_FRACTION, SEED)


def churn_training_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the training table, write it with its parameters, and return it."""
    out = out or work_dir(spark, "churn_training_table")
    t = build_training_table(spark, base)
    t.write.mode("overwrite").parquet(os.path.join(out, "table"))
    t = spark.read.parquet(os.path.join(out, "table"))
    params = t.select(F.first("obs_time").alias("obs_time")).select(
        F.to_json(F.struct(F.col("obs_time").cast("string").alias("obs_time"),
                           F.lit(HORIZON_MONTHS).alias("horizon_months"),
                           F.lit(MIN_HISTORY_DAYS).alias("min_history_days"),
                           F.lit(VAL_FRACTION).alias("val_fraction"),
                           F.lit(SEED).alias("seed"))).alias("params"))
    params.coalesce(1).write.mode("overwrite").text(os.path.join(out, "params"))
    cols = [KEY, "label", "sample", "age", "tenure_months", "plan", "city_pooled", "t_n_txn",
            "t_amt_mean", "t_days_since_last", "n_n_notices", "n_days_since_last"]
    rest = [c for c in t.columns if c not in cols and c != "obs_time"]
    return t.select(*cols, *rest)


def numeric_features(df: DataFrame) -> list[str]:
    skip = {"label", "fold"}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def _table(spark: SparkSession, base: str) -> DataFrame:
    """The training table, materialised once per job so that several uses share it."""
    return build_training_table(spark, base).drop("obs_time").checkpoint()


def dev():
    """Rows of the development sample."""
    return F.col("sample") == "dev"


def _long(t: DataFrame) -> DataFrame:
    return to_long(t, [KEY, "sample", "label"], numeric_features(t))


# ------------------------------------------------------------------ splits and encoders

def assign_folds(spark: SparkSession, base: str, k: int = FOLDS) -> DataFrame:
    """Dev rows dealt into k folds stratified by label, in seeded-hash order."""
    t = _table(spark, base).where(dev())
    return E.assign_folds(t.select(KEY, "label"), KEY, k, SEED, stratify="label").select(
        KEY, F.col("label").cast("int"), "fold")


def _with_folds(spark: SparkSession, base: str) -> DataFrame:
    t = _table(spark, base)
    folds = E.assign_folds(t.where(dev()).select(KEY, "label"), KEY, FOLDS, SEED, "label").select(KEY, "fold")
    return t.join(folds, KEY, "left").checkpoint()


def woe_encode(spark: SparkSession, base: str) -> DataFrame:
    """Weight of evidence of ``plan`` and ``city_pooled`` values learned on dev rows."""
    t = _table(spark, base)
    return E.woe_table(t, ["plan", "city_pooled"], "label", dev())


def oof_target_encode(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold label mean of ``city_pooled``; held-out rows average the fold codes."""
    t = _with_folds(spark, base)
    enc = E.oof_encode(t, "city_pooled", "fold", dev(), FOLDS, label="label")
    return enc.select(KEY, "sample", "city_pooled", F.col("_enc").alias("te_city"))


def oof_count_encode(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold dev row count of ``plan``; held-out rows average the fold counts."""
    t = _with_folds(spark, base)
    enc = E.oof_encode(t, "plan", "fold", dev(), FOLDS)
    return enc.select(KEY, "sample", "plan", F.col("_enc").alias("ce_plan"))


def pool_rare(spark: SparkSession, base: str, min_count: int = 20) -> DataFrame:
    """City values rare among dev rows, unseen or null become 'others'."""
    t = _table(spark, base)
    return E.pool_rare(t.select(KEY, "sample", F.col("city_clean").alias("city")), "city", dev(),
                       min_count, name="city_pooled_dev").select(KEY, "city", "city_pooled_dev")


def median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features filled with their exact dev median; all-null features dropped."""
    long = _long(_table(spark, base))
    return E.apply_median(long, E.fit_median(long, dev())).select(KEY, "feature", "value")


def compress_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Values beyond the dev IQR bounds pulled back towards them."""
    long = _long(_table(spark, base))
    return E.apply_compress(long, E.fit_compress(long, dev())).select(KEY, "feature", "value")


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """(x - dev mean) / dev population std; 0 for constant features."""
    long = _long(_table(spark, base))
    return E.apply_standardize(long, E.fit_standardize(long, dev())).select(KEY, "feature", "value")


def preprocess_chain(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the chain on dev rows, save it, reload it and apply it to all rows."""
    out = out or work_dir(spark, "preprocess_chain")
    long = _long(_table(spark, base))
    E.PreprocessChain().fit(long, dev()).save(out)
    chain = E.PreprocessChain.load(spark, out)
    return chain.transform(long).select(KEY, "feature", "value")


# ------------------------------------------------------------------ profiling and selection

def feature_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric feature on dev rows: type, range, mean, exact median, sample std,
    missing count and share, and AUC after median fill."""
    t = _table(spark, base)
    feats = numeric_features(t)
    dtypes = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in t.schema.fields
                                    if f.name in feats], "feature string, dtype string")
    long = _long(t).where(dev())
    n_dev = F.count(F.lit(1))
    stats = long.groupBy("feature").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count_if(F.col("value").isNull()).alias("n_missing"), n_dev.alias("_n"))
    med = E.fit_median(long, F.lit(True))
    filled = E.apply_median(long, med)
    auc = auc_table(filled, "label", "value", ["feature"]).select("feature", "auc")
    return (dtypes.join(stats, "feature").join(med, "feature", "left").join(auc, "feature", "left")
            .select("feature", "dtype", "min", "max", "mean", "median", "std", "n_missing",
                    (F.col("n_missing") / F.col("_n")).alias("missing_share"), "auc"))


def _mi_bins(long: DataFrame) -> DataFrame:
    """Bin each feature: 10 equal-width bins inside its IQR bounds plus below,
    at-or-above-high and null bins when it has more than 10 distinct values,
    otherwise one bin per value and one for null."""
    nn = long.where(F.col("value").isNotNull())
    q = exact_quantiles(nn, ["feature"], "value", {"_q1": 0.25, "_q3": 0.75}).drop("n")
    ext = nn.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                    F.count_distinct("value").alias("_nd"))
    low, high = iqr_bounds(F.col("_q1"), F.col("_q3"), F.col("_min"), F.col("_max"))
    p = q.join(ext, "feature").select("feature", "_nd", low.alias("_lo"), high.alias("_hi"))
    x = F.col("value")
    inner = F.floor((x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * 10).cast("int")
    binned = F.when(x.isNull(), F.lit("null")).when(F.col("_nd") <= 10, x.cast("string")) \
        .when(x < F.col("_lo"), F.lit("below")).when(x >= F.col("_hi"), F.lit("high")) \
        .otherwise(F.least(inner, F.lit(9)).cast("string"))
    return long.join(F.broadcast(p), "feature", "left").withColumn("bin", binned)


def mutual_information(spark: SparkSession, base: str) -> DataFrame:
    """Mutual information in nats between each binned feature and the label, dev rows."""
    long = _long(_table(spark, base)).where(dev())
    return mutual_information_long(long)


def mutual_information_long(long: DataFrame) -> DataFrame:
    cells = _mi_bins(long).groupBy("feature", "bin", "label").agg(F.count(F.lit(1)).alias("n_by"))
    n = cells.groupBy("feature").agg(F.sum("n_by").alias("_n"))
    pb = cells.groupBy("feature", "bin").agg(F.sum("n_by").alias("n_b"))
    py = cells.groupBy("feature", "label").agg(F.sum("n_by").alias("n_y"))
    j = cells.join(n, "feature").join(pb, ["feature", "bin"]).join(py, ["feature", "label"])
    term = (F.col("n_by") / F.col("_n")) * F.log(F.col("n_by") * F.col("_n") / (F.col("n_b") * F.col("n_y")))
    return j.groupBy("feature").agg(F.count_distinct("bin").cast("int").alias("n_bins"),
                                    F.sum(term).alias("mi"))


def quartile_rates(spark: SparkSession, base: str) -> DataFrame:
    """Event rate in four equal-count slices of each feature sorted by (value,
    label), edges at round(i n / 4) half to even; slice 0 holds the nulls."""
    long = _long(_table(spark, base)).where(dev()).select("feature", "value", F.col("label").cast("int"))
    nn = long.where(F.col("value").isNotNull())
    pos = with_positions(nn, ["feature"], ["value", "label"])
    n = nn.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"))
    edge = [F.bround(F.col("_n") * i / 4.0, 0) for i in range(5)]
    sl = reduce(lambda acc, i: acc.when(F.col("_pos") < edge[i], F.lit(i)), range(1, 5), F.when(F.lit(False), 0))
    sliced = pos.join(n, "feature").withColumn("slice", sl.otherwise(F.lit(4)))
    counted = sliced.groupBy("feature", "slice").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    F.avg("label").alias("rate"))
    nulls = long.where(F.col("value").isNull()).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("rate")).withColumn("slice", F.lit(0))
    grid = long.select("feature").distinct().withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(4))))
    both = counted.unionByName(nulls)
    return grid.join(both, ["feature", "slice"], "left").select(
        "feature", F.col("slice").cast("int"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "rate")


def _dev_matrix(t: DataFrame, feats: list[str]):
    """Pearson correlation of ``feats`` over dev rows with nulls filled by dev means,
    computed distributed; only the p x p matrix reaches the driver."""
    dev_rows = t.where(dev())
    means = dev_rows.agg(*[F.avg(c).alias(c) for c in feats]).first().asDict()
    filled = dev_rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c] if means[c] is not None else 0.0))
                          .alias(c) for c in feats])
    vec = VectorAssembler(inputCols=feats, outputCol="_v").transform(filled)
    return Correlation.corr(vec, "_v").first()[0].toArray()


def cluster_features(spark: SparkSession, base: str, cutoff: float = 0.7) -> DataFrame:
    """Single-linkage groups of features with |r| >= cutoff; each group keeps the
    member with the highest mutual information (ties: smaller name)."""
    t = _table(spark, base)
    feats = numeric_features(t)
    dev_rows = t.where(dev())
    spread = dev_rows.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in feats]).first().asDict()
    feats = [c for c in feats if spread[c] not in (None, 0.0)]
    r = np.abs(np.nan_to_num(_dev_matrix(t, feats)))
    parent = list(range(len(feats)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            if r[i, j] >= cutoff:
                parent[find(i)] = find(j)
    groups: dict[int, list[str]] = {}
    for i, f in enumerate(feats):
        groups.setdefault(find(i), []).append(f)
    rows = [(f, min(g), len(g)) for g in groups.values() for f in g]
    comp = spark.createDataFrame(rows, "feature string, cluster string, size int")
    mi = mutual_information_long(_long(t).where(dev())).select("feature", "mi")
    j = comp.join(mi, "feature", "left")
    best = (j.select("cluster", "feature", "mi")
             .groupBy("cluster").agg(F.min_by("feature", F.struct(-F.col("mi"), F.col("feature"))).alias("_best")))
    return j.join(best, "cluster").select("feature", "cluster", "size", "mi",
                                          (F.col("feature") == F.col("_best")).alias("keep"))


def variance_inflation(spark: SparkSession, base: str, limit: float = 10.0) -> DataFrame:
    """VIF of each preprocessed feature on the others, from the inverse of the
    dev correlation matrix; null when the fit is perfect."""
    t = _table(spark, base)
    long = _long(t)
    chain = E.PreprocessChain().fit(long, dev())
    feats = sorted(r["feature"] for r in chain.params.select("feature").collect())
    wide = pivot_wide(chain.transform(long).where(dev()), [KEY, "sample"], feats)
    wide = wide.withColumn("sample", F.lit("dev"))
    sd = wide.agg(*[F.stddev_pop(c).alias(c) for c in feats]).first().asDict()
    usable = [c for c in feats if sd[c] not in (None, 0.0)]
    rows = []
    if usable:
        r = _dev_matrix(wide, usable)
        for i, f in enumerate(usable):
            others = [j for j in range(len(usable)) if j != i]
            if not others:
                rows.append((f, 1.0))
                continue
            rx = r[np.ix_(others, others)]
            ry = r[others, i]
            beta, *_ = np.linalg.lstsq(rx, ry, rcond=None)
            r2 = float(ry @ beta)
            rows.append((f, None if r2 >= 1 - 1e-9 else 1.0 / (1.0 - r2)))
    rows += [(c, None) for c in feats if c not in usable]
    out = spark.createDataFrame(rows, "feature string, vif double")
    return out.withColumn("keep", F.coalesce(F.col("vif") <= limit, F.lit(False)))


def recursive_elimination(spark: SparkSession, base: str, keep: float = 0.1, step: float = 0.05) -> DataFrame:
    """Refit a logistic regression on the preprocessed dev rows, dropping the
    features with the smallest absolute coefficients each round, until a tenth
    remain.  ``round_dropped`` is null for the survivors; ``rank`` 1 is best."""
    t = _table(spark, base)
    long = _long(t)
    chain = E.PreprocessChain().fit(long, dev())
    feats = sorted(r["feature"] for r in chain.params.select("feature").collect())
    wide = pivot_wide(chain.transform(long).where(dev()), [KEY, "label"], feats).checkpoint()
    remaining = list(feats)
    target = max(1, int(round(keep * len(feats))))
    per_round = max(1, int(round(step * len(feats))))
    dropped: list[tuple[str, int]] = []
    rnd = 0
    while len(remaining) > target:
        data = VectorAssembler(inputCols=remaining, outputCol="_v").transform(
            wide.na.fill(0.0, subset=remaining))
        model = LogisticRegression(featuresCol="_v", labelCol="label", maxIter=50).fit(data)
        coef = np.abs(model.coefficients.toArray())
        order = sorted(range(len(remaining)), key=lambda i: (coef[i], remaining[i]))
        n_drop = min(per_round, len(remaining) - target)
        for i in order[:n_drop]:
            dropped.append((remaining[i], rnd))
        gone = {remaining[i] for i in order[:n_drop]}
        remaining = [f for f in remaining if f not in gone]
        rnd += 1
    rows = [(f, None) for f in remaining] + dropped[::-1]
    ranked = [(f, r, i + 1) for i, (f, r) in enumerate(rows)]
    return spark.createDataFrame(ranked, "feature string, round_dropped int, rank int")


def max_auc_impute(spark: SparkSession, base: str) -> DataFrame:
    """Per feature with dev nulls: the fill among median, min, max, p25, p75, mean
    and 0 (learned on the other fold) whose filled feature best separates the
    label on the held-out fold, as mean max(AUC, 1 - AUC) over two folds; the
    winner is refitted on all dev rows."""
    t = _with_folds(spark, base).where(dev())
    long = to_long(t.withColumn("f2", F.col("fold") % 2), [KEY, "label", "f2"], numeric_features(t.drop("f2")))
    with_nulls = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).alias("_nn")) \
        .where(F.col("_nn") > 0).select("feature")
    long = long.join(with_nulls, "feature")
    methods = ["median", "min", "max", "p25", "p75", "mean", "zero"]

    def candidates(d: DataFrame, by: list[str]) -> DataFrame:
        q = exact_quantiles(d, by, "value", {"median": 0.5, "p25": 0.25, "p75": 0.75}).drop("n")
        a = d.where(F.col("value").isNotNull()).groupBy(*by).agg(
            F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
        j = q.join(a, by).withColumn("zero", F.lit(0.0))
        m = F.explode(F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(n).alias("method"),
                                         F.col(n).alias("fill")) for i, n in enumerate(methods)]))
        return j.select(*by, m.alias("_m")).select(*by, "_m.*")

    fitted = candidates(long, ["feature", "f2"]).withColumn("f2", 1 - F.col("f2"))
    held = long.join(fitted, ["feature", "f2"]).withColumn("value", F.coalesce("value", "fill"))
    auc = auc_table(held, "label", "value", ["feature", "f2", "idx", "method"])
    score = auc.withColumn("_a", F.greatest(F.col("auc"), 1 - F.col("auc"))) \
        .groupBy("feature", "idx", "method").agg(F.avg("_a").alias("mean_auc"))
    best = score.groupBy("feature").agg(F.max_by(F.struct("idx", "method", "mean_auc"),
                                                 F.struct(F.col("mean_auc"), -F.col("idx"))).alias("_b"))
    best = best.select("feature", "_b.*")
    refit = candidates(long, ["feature"]).select("feature", "idx", "fill")
    return best.join(refit, ["feature", "idx"]).select("feature", "method", F.col("fill").alias("fill_value"),
                                                       "mean_auc")


# ------------------------------------------------------------------ model and evaluation

def feature_vectors(chain: E.PreprocessChain, rows: DataFrame, ids: list[str]) -> DataFrame:
    """One vector ``features`` per distinct ``ids`` of ``rows``, preprocessed by the fitted chain.

    The features stay columns, so a member is one row throughout, however many features there are.
    """
    values = chain.columns()
    wide = rows.select(*ids, *[v.alias(c) for c, v in values.items()]).na.fill(0.0, subset=list(values))
    wide = VectorAssembler(inputCols=list(values), outputCol="features", handleInvalid="keep").transform(wide)
    return wide.select(*ids, "features").dropDuplicates(ids)


def _model_matrix(spark: SparkSession, base: str):
    t = _with_folds(spark, base)
    ids = [KEY, "sample", "label", "fold"]
    chain = E.PreprocessChain().fit(to_long(t, ids, numeric_features(t)), dev())
    return feature_vectors(chain, t, ids).checkpoint(), chain


def train_churn_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fold models on dev rows: each dev row is scored by the model that did not
    see it, val rows by the mean of the fold models.  Models are saved."""
    out = out or work_dir(spark, "train_churn_model")
    data, chain = _model_matrix(spark, base)
    chain.save(os.path.join(out, "chain"))
    prob = vector_to_array(F.col("probability"))[1]
    dev_parts, val_parts = [], []
    val = data.where(~dev())
    for f in range(FOLDS):
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
        model = lr.fit(data.where(dev() & (F.col("fold") != f)))
        model.write().overwrite().save(os.path.join(out, f"fold_{f}"))
        dev_parts.append(model.transform(data.where(dev() & (F.col("fold") == f)))
                         .select(KEY, "sample", "label", "fold", prob.alias("score")))
        val_parts.append(model.transform(val).select(KEY, prob.alias("score")))
    oof = reduce(DataFrame.unionByName, dev_parts)
    held = (reduce(DataFrame.unionByName, val_parts).groupBy(KEY).agg(F.avg("score").alias("score"))
            .join(val.select(KEY, "sample", "label"), KEY)
            .select(KEY, "sample", "label", F.lit(None).cast("int").alias("fold"), "score"))
    scored = oof.unionByName(held).select(KEY, "sample", F.col("label").cast("int"), "fold", "score")
    scored.write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of the model scores per sample and over all rows."""
    s = train_churn_model(spark, base)
    per = auc_table(s, "label", "score", ["sample"])
    allr = auc_table(s.withColumn("sample", F.lit("all")), "label", "score", ["sample"])
    return per.unionByName(allr)


def model_report(spark: SparkSession, base: str) -> DataFrame:
    """AUC and clipped log loss for dev and val rows, and the spread of per-fold dev AUC."""
    s = train_churn_model(spark, base)
    auc = auc_table(s, "label", "score", ["sample"]).select("sample", "auc")
    ll = s.groupBy("sample").agg(F.avg(log_loss("label", "score")).alias("logloss"))
    per = auc.join(ll, "sample").select("sample", "auc", "logloss",
                                        *[F.lit(None).cast("double").alias(c)
                                          for c in ["fold_mean", "fold_std", "fold_min", "fold_max"]])
    folds = auc_table(s.where(dev()), "label", "score", ["fold"])
    fold_row = folds.agg(F.avg("auc").alias("fold_mean"), F.stddev_pop("auc").alias("fold_std"),
                         F.min("auc").alias("fold_min"), F.max("auc").alias("fold_max")) \
        .select(F.lit("fold").alias("sample"), F.lit(None).cast("double").alias("auc"),
                F.lit(None).cast("double").alias("logloss"), "fold_mean", "fold_std", "fold_min", "fold_max")
    return per.unionByName(fold_row)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of val scores at 0.01 ... 0.99."""
    s = train_churn_model(spark, base).where(F.col("sample") == "val")
    return sweep_table(s, "label", "score")


def cutoff_of(scores: DataFrame, min_precision: float = 0.2) -> float | None:
    """The threshold with the best F1 on the val rows of ``train_churn_model``; None without val rows."""
    sweep = sweep_table(scores.where(F.col("sample") == "val"), "label", "score")
    return pick_cutoff(sweep, min_precision).first()["cutoff"]


def best_cutoff(spark: SparkSession, base: str, min_precision: float = 0.2) -> DataFrame:
    """Class every member with the best-F1 threshold of the val sweep."""
    s = train_churn_model(spark, base)
    c = cutoff_of(s, min_precision)
    return s.select(KEY, F.lit(c).cast("double").alias("cutoff"),
                    F.when(F.col("score") >= F.lit(c), 1).otherwise(0).alias("predicted"))


def score_bands(spark: SparkSession, base: str) -> DataFrame:
    """Ten bands cut at the lowest dev score of each dev decile."""
    s = train_churn_model(spark, base)
    return E.score_bands(s, "score", dev()).select(KEY, "score", "band")


# ------------------------------------------------------------------ spending

def spend_features(spark: SparkSession, base: str) -> DataFrame:
    """Per member, purchases as known a week before the data end, and the amount spent in that week."""
    return purchases(spark, base).drop("last_purchase")


def purchases(spark: SparkSession, base: str) -> DataFrame:
    """The features of ``spend_features`` and the time of the last purchase they cover.

    Totals, the last three weeks and the time before them come from one aggregate over the
    completed outbound transactions; members without a purchase before the last week are left out.
    """
    tx = _txns(spark, base)
    end = observation_literal(tx, 0)
    known, recent = end - F.expr("INTERVAL 7 DAYS"), end - F.expr("INTERVAL 28 DAYS")
    at, amount = F.col("created_date"), F.coalesce(F.nanvl("amount_usd", F.lit(0.0)), F.lit(0.0))
    total = lambda when, x: F.coalesce(F.sum(F.when(when, x)), F.lit(0))
    g = (tx.where("transactions_state = 'COMPLETED' AND direction = 'OUTBOUND'").groupBy(KEY).agg(
        F.count_if(at <= known).alias("n"), total(at <= known, amount).alias("amount"),
        F.count_if((at > recent) & (at <= known)).alias("n_recent"),
        total((at > recent) & (at <= known), amount).alias("amount_recent"),
        F.count_if(at <= recent).alias("_n_prior"), total(at <= recent, amount).alias("_amount_prior"),
        F.min(F.when(at <= known, at)).alias("_first"), F.max(F.when(at <= known, at)).alias("_last"),
        total(at > known, amount).alias("next_week_amount")).where("n > 0"))
    g = g.withColumn("tenure_days", days_between("_first", "_last")).withColumn("tenure_months", whole_months("_first", "_last"))
    or_zero = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return g.select(
        KEY, "n", "amount", "n_recent", "amount_recent", "tenure_days", "tenure_months",
        F.try_divide("n", "tenure_months").alias("n_per_month"), F.try_divide("amount", "tenure_months").alias("amount_per_month"),
        F.try_divide("n_recent", "_n_prior").alias("n_accel"), F.try_divide("amount_recent", "_amount_prior").alias("amount_accel"),
        (F.col("n_recent") / 3).alias("n_per_week"), (F.col("amount_recent") / 3).alias("amount_per_week"),
        or_zero("n_recent", "n").alias("n_share"), or_zero("amount_recent", "amount").alias("amount_share"),
        or_zero("amount", "n").alias("amount_per_txn"), or_zero("amount_recent", "n_recent").alias("amount_per_txn_recent"),
        "next_week_amount", F.col("_last").alias("last_purchase"))
