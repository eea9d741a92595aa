"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last stage return documents, so a stage can be run or inspected on its own. Those stages
preserve extra columns of any name, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tallymark.llm import settings
from tallymark.llm.credentials import redact_secrets
from tallymark.llm.mixing import mix_sources, prose_ratio
from tallymark.llm.pieces import PieceModel, encode_pieces
from tallymark.llm.simhash import drop_near_duplicates
from tallymark.llm.toxicity import drop_toxic
from tallymark.llm.words import word_count
from tallymark.sources.lake import Lake
from tallymark.sources.scratch import materialize, release


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus labels.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are kept.
    """
    settings.limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, settings.toxicity_model(spark, sf_dir), settings.TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates.

    Null and blank texts form one group. Null ids sort last, and identical rows are reduced to one.
    """
    settings.limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, **settings.SIMHASH)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the modified texts.

    All rows are kept, including duplicates and rows with a null id or text.
    """
    return redact_secrets(docs, length_column="n_chars")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of words.

    Null sources count as one source. Null and empty texts have zero words, and duplicate rows tie.
    """
    return mix_sources(
        docs, size=word_count("text"), quality=prose_ratio("text"), **settings.MIX
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and check that it round-trips.

    Returns one row per input row. ``ids`` is null for null text and empty for empty text.
    """
    settings.limit_arrow_batch_size(spark)
    return encode_pieces(docs, PieceModel.load(spark)).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        array_size("ids").alias("n_tokens"),
        "round_trip",
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("source_mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the result goes to OUTPUT/training_mix"
    )
    args = parser.parse_args()
    session = SparkSession.builder.appName("tallymark").getOrCreate()
    Lake(session, args.output).replace("training_mix", run(session, args.data))
