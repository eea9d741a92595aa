"""Default settings shared by the predefined reports and the corpus pipeline."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from tallymark.llm.mixing import cyclic_weights
from tallymark.llm.tables import DOCUMENTS, LABELS
from tallymark.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.3
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

SIMHASH = {"shingle_words": 3, "max_distance": 3}

MIX = {"weights": cyclic_weights(3, 1, 2), "budget_share": 1.5, "max_epochs": 2}

_HELD_OUT_FOLD = 2

# Executors hold several copies of each Arrow batch, all in off-heap memory.
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's default, unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the fold that is excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == _HELD_OUT_FOLD


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, excluding the held-out fold."""
    labels = LABELS.read(spark, data_dir).filter(~held_out(TOXICITY_FOLDS))
    return fit_toxicity(DOCUMENTS.read(spark, data_dir), labels)
