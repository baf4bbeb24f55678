"""Dialogue state tracking turn by turn as predictions arrive.

Predictions (dialogue_id, turn_idx, service, intent, informed (slot, value)
pairs) are grouped by (dialogue, service) with ``applyInPandasWithState``.  The
group state keeps, per slot, every (turn, value) informed so far, so the state
after any turn is the latest value per slot at or before it.  An arriving turn
emits its state rows, and those of all later turns again, with a higher
``version``; ``read_dialogue_states`` returns the latest version of each turn, so
turns may arrive in any order.  The state store and the source progress live in the
checkpoint, so a restarted stream continues where it stopped.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

PREDICTION_SCHEMA = ("dialogue_id string, turn_idx int, service string, intent string, "
                     "informed array<struct<slot:string,value:string>>")
OUTPUT_SCHEMA = "dialogue_id string, turn_idx int, service string, slot string, value string, version int"
STATE_SCHEMA = "history string, emitted string, version int"


def _fold_group(key, batches, state):
    dialogue_id, service = key
    history: dict[str, list] = {}
    emitted: set[int] = set()
    version = 0
    if state.exists:
        saved_history, saved_emitted, version = state.get
        history = json.loads(saved_history)
        emitted = set(json.loads(saved_emitted))
    new_turns = []
    for pdf in batches:
        for turn, informed in zip(pdf["turn_idx"], pdf["informed"]):
            turn = int(turn)
            for item in (informed if informed is not None else []):
                history.setdefault(item["slot"], []).append([turn, item["value"]])
            new_turns.append(turn)
    rows = []
    version += 1
    emitted |= set(new_turns)
    for turn in sorted(t for t in emitted if t >= min(new_turns)):
        for slot, entries in history.items():
            best = None
            for e in entries:  # the latest turn wins; within a turn, the later mention
                if e[0] <= turn and (best is None or e[0] >= best[0]):
                    best = e
            if best is not None:
                rows.append((dialogue_id, turn, service, slot, best[1], version))
    state.update((json.dumps(history), json.dumps(sorted(emitted)), version))
    yield pd.DataFrame(rows, columns=["dialogue_id", "turn_idx", "service", "slot", "value", "version"])


def dialogue_state_stream(predictions: DataFrame) -> DataFrame:
    """The running state rows of a streaming predictions DataFrame."""
    return predictions.groupBy("dialogue_id", "service").applyInPandasWithState(
        _fold_group, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_dialogue_state_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                files_per_batch: int = 1, available_now: bool = True):
    """Track states from prediction parquet files in ``landing`` into ``out``."""
    source = (spark.readStream.schema(PREDICTION_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d").parquet(landing))
    writer = (dialogue_state_stream(source).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_dialogue_states(spark: SparkSession, out: str) -> DataFrame:
    """The state after every turn, as known from all predictions so far."""
    rows = spark.read.parquet(out)
    turn = ["dialogue_id", "service", "turn_idx"]
    latest = rows.groupBy(*turn).agg(F.max("version").alias("version"))
    return rows.join(latest, [*turn, "version"]).select("dialogue_id", "turn_idx", "service", "slot", "value")
