"""An intent classifier that knows when no intent fits.

Words are hashed into counts, weighted by rarity, and judged by a multinomial logistic
regression.  Below one threshold of its confidence a message is out of scope.  Training data hold
no such messages, so the threshold is found by hiding known intents: models that never saw
a quarter of the intents should reject those and still recognise the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GROUPS = 4  # intents are hidden a quarter at a time
FOLDS = 4   # a quarter of the texts is held out to find the threshold


class IntentModel:
    """A fitted pipeline with the names of its classes."""

    def __init__(self, stages: PipelineModel, names: list[str]):
        self.stages, self.names = stages, names

    @classmethod
    def fit(cls, rows: DataFrame, words: str = "words", intent: str = "intent") -> IntentModel:
        indexer = StringIndexer(inputCol=intent, outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
        stages = Pipeline(stages=[
            HashingTF(inputCol=words, outputCol="_counts", numFeatures=FEATURES), IDF(inputCol="_counts", outputCol="_weights"),
            LogisticRegression(featuresCol="_weights", labelCol="_label", family="multinomial", regParam=0.01, maxIter=50)])
        return cls(stages.fit(indexer.transform(rows)), list(indexer.labels))

    def score(self, rows: DataFrame, words: str = "words") -> DataFrame:
        """Add ``best``, the likeliest intent, and its ``confidence``; 0 for rows without words."""
        names = F.array(*[F.lit(n) for n in self.names])
        confidence = F.when(F.size(words) > 0, F.array_max(vector_to_array("probability"))).otherwise(0.0)
        return self.stages.transform(rows).select(
            *rows.columns, F.get(names, F.col("prediction").cast("int")).alias("best"), confidence.alias("confidence"))


def rejection_threshold(rows: DataFrame, words: str = "words", intent: str = "intent") -> float:
    """The confidence, in hundredths, that best parts known from hidden intents on held-out texts.

    Chosen is the highest mean of two shares: known messages recognised, and hidden ones rejected.
    With fewer than three intents nothing can be hidden, and the lowest threshold is returned.
    """
    names = sorted(r[0] for r in rows.select(intent).distinct().collect())  # one row per intent
    if len(names) < 3:
        return 0.01
    held = F.pmod(F.xxhash64(words), F.lit(FOLDS)) == 0
    counts = []
    for g in range(min(GROUPS, len(names))):
        hidden = F.col(intent).isin(names[g::GROUPS])
        seen = rows.where(~held & ~hidden)
        if seen.select(intent).distinct().count() < 2:
            continue
        scored = IntentModel.fit(seen, words, intent).score(rows.where(held), words)
        level = F.least(F.floor(F.col("confidence") * 100), F.lit(99)).cast("int")
        counts += scored.groupBy(level.alias("level"), hidden.alias("hidden")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("best") == F.col(intent)).alias("hits")).collect()
    total = lambda side: max(sum(c.n for c in counts if c.hidden == side), 1)

    def quality(i: int) -> float:
        return (sum(c.hits for c in counts if not c.hidden and c.level >= i) / total(False)
                + sum(c.n for c in counts if c.hidden and c.level < i) / total(True))

    return max(range(1, 100), key=quality) / 100
