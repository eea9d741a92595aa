"""Predefined corpus reports. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    substring_index,
    transform,
    when,
)

from tallymark.llm import settings
from tallymark.llm.credentials import SECRET_PATTERNS, scan_secrets
from tallymark.llm.embedding_duplicates import embedding_duplicate_groups
from tallymark.llm.language_model import score_documents
from tallymark.llm.mixing import plan_mix, prose_ratio
from tallymark.llm.neighbours import build_index, nearest_neighbours
from tallymark.llm.phrases import remove_repeated_passages
from tallymark.llm.pieces import PieceModel, encode_pieces
from tallymark.llm.simhash import near_duplicate_groups
from tallymark.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from tallymark.llm.toxicity import score_toxicity
from tallymark.llm.warc import extract_page_id, read_warc, write_warc
from tallymark.llm.words import word_count
from tallymark.sources.scratch import materialize, create_scratch_folder


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new folder, read them back and summarize each record."""
    folder = folder or f"{create_scratch_folder(spark)}/archives"
    write_warc(PAGES.read(spark, data_dir), folder)
    # Revisit records have no payload, but their HTTP headers still carry the content length.
    content_length = col("http_headers")["content-length"].cast("bigint")
    size = when(col("record_type") == "revisit", content_length).otherwise(
        length("payload")
    )
    return read_warc(spark, folder).select(
        extract_page_id("record_id").alias("page_id"),
        size.alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir), **settings.SIMHASH)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = _load_documents(spark, data_dir)
    return score_toxicity(documents, settings.toxicity_model(spark, data_dir)).select(
        "doc_id",
        settings.held_out(settings.TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and report word counts and a hash of each remaining text."""
    return remove_repeated_passages(_load_documents(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target under the default mix."""
    doc_stats = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        prose_ratio("text").alias("quality"),
    )
    plan = plan_mix(
        materialize(doc_stats), size="size", quality="quality", **settings.MIX
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a hash of the high-confidence matches."""
    strong_kinds = [pattern.name for pattern in SECRET_PATTERNS if not pattern.weak]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    return scan_secrets(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label at cosine similarity 0.93."""
    return embedding_duplicate_groups(EMBEDDINGS.read(spark, data_dir), threshold=0.93)


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = encode_pieces(
        _load_documents(spark, data_dir), PieceModel.load(spark, model_path)
    )
    return encoded.select(
        "doc_id", "ids", array_size("ids").alias("n_tokens"), "round_trip"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likelihood under a hidden Markov model and a unigram baseline."""
    is_training = ~settings.held_out(settings.LANGUAGE_MODEL_FOLDS)
    scores = score_documents(_load_documents(spark, data_dir), is_training)
    return scores.select(
        "doc_id", (~col("in_training")).alias("held_out"), *scores.columns[2:]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return nearest_neighbours(build_index(embeddings), queries, k=5)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, capping the Arrow batch size for operators that run in Python."""
    settings.limit_arrow_batch_size(spark)
    return DOCUMENTS.read(spark, data_dir)
