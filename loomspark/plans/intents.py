"""Intent detection: tidy utterances and the quality of an intent classifier.

Table ``utterances``: one row per message with its intent, a train or test sample, and on
test rows the probabilities that a classifier gave to the intents it found likely.  Messages
that fit no intent are ``OUT_OF_SCOPE``, which the classifier never lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.classes import class_probabilities, curve_areas, curve_points, weighted_f1
from ..operators.intent_model import IntentModel, rejection_threshold
from ..operators.stems import conflate
from ..operators.text import expand_contractions
from ..session import work_dir
from ..sources.tables import read_table

OUT_OF_SCOPE = "OUT_OF_SCOPE"
SIGNATURE = r"(?s)Sent from.*?([.!?][ \t\r\n]|\z)"  # up to the end of its sentence
IN_SCOPE_FLOOR = 0.95  # share of the best in-scope accuracy that a threshold must keep


def _clean_words() -> Column:
    """The words of ``text`` without signature, contractions and capitals; null for a null text."""
    words = F.filter(F.split(F.regexp_replace("text", SIGNATURE, " "), r"[ \t\r\n]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.lower(expand_contractions(w)))


def clean_utterances(spark: SparkSession, base: str) -> DataFrame:
    """Messages without signatures, contractions, capitals and stray white space; null stays null."""
    return read_table(spark, base, "utterances").select("utterance_id", F.array_join(_clean_words(), " ").alias("clean_text"))


def conflate_terms(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean messages with every word reduced to its stem; writes the stem and count of each distinct word below ``out``."""
    out = out or work_dir(spark, "conflated-terms")
    return conflate(clean_utterances(spark, base), "utterance_id", "clean_text", "stem_text", os.path.join(out, "terms"))


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "utterances").where("sample = 'test' AND size(scores) > 0")


def _judged(spark: SparkSession, base: str) -> DataFrame:
    rows = class_probabilities(_scored(spark, base), "intent", "scores", OUT_OF_SCOPE)
    return rows.withColumn("predicted", F.col("ranked")[0]["name"])


def multiclass_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One row of accuracy, hits among the top three, weighted F1 and AUC over the scored test messages.

    Misclassified messages are also written to a folder, with the predicted intent and its probability.
    """
    judged = _judged(spark, base)
    right = F.coalesce(F.col("predicted") == F.col("intent"), F.lit(False))
    (judged.where(~right).select("utterance_id", "text", "intent", "predicted", F.col("ranked")[0]["probability"].alias("probability"))
     .write.parquet(work_dir(spark, "misclassified")))
    top = F.transform(F.slice("ranked", 1, 3), lambda k: k["name"])
    share = lambda hit: F.avg(F.coalesce(hit, F.lit(False)).cast("double"))
    overall = judged.agg(F.count(F.lit(1)).alias("n_rows"), share(right).alias("accuracy"),
                         share(F.array_contains(top, F.col("intent"))).alias("recall_at_3"))
    areas = curve_areas(curve_points(judged, "intent")).agg(
        F.avg(F.when(F.col("class") != "micro", F.col("auc"))).alias("macro_auc"),
        F.max(F.when(F.col("class") == "micro", F.col("auc"))).alias("micro_auc"))
    f1 = weighted_f1(judged.where(F.col("intent") != OUT_OF_SCOPE), "intent", "predicted")
    return overall.crossJoin(f1).crossJoin(areas).select(
        "n_rows", "accuracy", "recall_at_3", "weighted_f1", "macro_auc", "micro_auc")


def class_curves(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and false-positive rate per intent, and for all pooled, at every probability that occurs."""
    p = curve_points(_judged(spark, base), "intent")
    return p.select("class", "threshold", "tp", "fp", F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    F.try_divide("tp", "all_pos").alias("recall"), F.try_divide("fp", "all_neg").alias("fpr"))


def _accuracy(right: Column, rows: Column) -> Column:
    return F.try_divide(right.cast("double"), rows)


def reject_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy when messages below each confidence are answered 'out of scope', and the threshold to choose.

    Each message is counted once, at the highest threshold its best intent reaches; sums over
    these hundred counts give every threshold.
    """
    best = F.array_min(F.transform("scores", lambda s: F.struct((-s["probability"]).alias("minus"), s["intent"].alias("name"))))
    level = F.floor((-F.col("best.minus")).cast("decimal(20,15)") * 100)
    outside = (F.col("intent") == OUT_OF_SCOPE).cast("int")
    hit = (F.col("intent") == F.col("best.name")).cast("int")
    counts = (_scored(spark, base).select("intent", best.alias("best"))
              .groupBy(F.least(level, F.lit(99)).alias("level"), outside.alias("outside"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits")))
    right = F.when(F.col("level") >= F.col("i"), F.col("hits")).otherwise(F.col("n") * F.col("outside"))
    part = lambda x, flag: F.sum(F.when(F.col("outside") == flag, x))
    steps = F.broadcast(spark.range(100).withColumnRenamed("id", "i"))
    sweep = steps.join(counts, F.lit(True), "left").groupBy("i").agg(
        _accuracy(F.sum(right), F.sum("n")).alias("acc"), _accuracy(part(right, 0), part(F.col("n"), 0)).alias("in_scope_acc"),
        _accuracy(part(right, 1), part(F.col("n"), 1)).alias("out_scope_acc"))
    enough = sweep.agg((F.max("in_scope_acc") * IN_SCOPE_FLOOR).alias("floor"))
    sweep = sweep.crossJoin(enough)
    good = F.coalesce(F.col("in_scope_acc") >= F.col("floor"), F.lit(True))
    choice = sweep.where(good).agg(F.max_by("i", F.struct(F.coalesce("out_scope_acc", F.lit(0.0)), -F.col("i"))).alias("choice"))
    return sweep.crossJoin(choice).select((F.col("i") / 100).alias("threshold"), "acc", "in_scope_acc", "out_scope_acc",
                                          (F.col("i") == F.col("choice")).alias("chosen"))


def intent_detector(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Learn intents from the training messages and classify the test messages, or answer 'out of scope'.

    Below ``out`` lie the fitted ``model``, its ``threshold`` with the class names, all ``answers`` and the
    ``misclassified`` messages.  Without two intents to learn from, every answer is 'out of scope'.
    """
    out = out or work_dir(spark, "intent-detector")
    none = F.array().cast("array<string>")
    rows = read_table(spark, base, "utterances").select(
        "utterance_id", "text", "intent", "sample", F.coalesce(F.transform(_clean_words(), F.lower), none).alias("words"))
    rows.where("sample = 'train' AND intent IS NOT NULL AND size(words) > 0").select("intent", "words").write.parquet(f"{out}/training")
    training = spark.read.parquet(f"{out}/training")
    test = rows.where("sample = 'test'")
    if training.select("intent").distinct().count() < 2:
        answers = test.withColumns({"predicted": F.lit(OUT_OF_SCOPE), "confidence": F.lit(0.0)})
    else:
        model, threshold = IntentModel.fit(training), rejection_threshold(training)
        model.stages.save(f"{out}/model")
        spark.createDataFrame([(threshold, model.names)], "threshold double, intents array<string>").write.parquet(f"{out}/threshold")
        answers = model.score(test).withColumn(
            "predicted", F.when(F.col("confidence") >= threshold, F.col("best")).otherwise(OUT_OF_SCOPE))
    answers.select("utterance_id", "text", "intent", "predicted", "confidence").write.parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    answers.where(~F.col("predicted").eqNullSafe(F.col("intent"))).write.parquet(f"{out}/misclassified")
    return answers.select("utterance_id", "predicted", "confidence")
