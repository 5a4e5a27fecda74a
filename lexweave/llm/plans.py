"""Plans that run each operator on its full table in a data directory, with production settings.

Each plan summarizes the operator's actual output as counts and checksums, which are cheap to
store and easy to compare between runs.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import scratch_folder
from lexweave.llm import page_archive, pii, secret_scan
from lexweave.llm.decontamination import find_leaks
from lexweave.llm.embedding_dedup import EmbeddingDedupConfig, find_embedding_duplicates
from lexweave.llm.line_dedup import dedup_lines
from lexweave.llm.near_dedup import NearDedupConfig, find_near_duplicates
from lexweave.llm.packing import pack_pieces
from lexweave.llm.pii_examples import bootstrap_spans, train_tagger
from lexweave.llm.sharding import shard_by_bytes, stored_size
from lexweave.llm.spans import Pattern, format_spans
from lexweave.llm.tokens import tokenize_into_pieces
from lexweave.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2
N_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
IS_HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        token_pieces(load(spark, data_dir, "documents")).drop("ids"), WINDOW
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with its token ``ids`` and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, WINDOW, END_ID, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group.

    Vectors are linked if they share a label and have a cosine similarity of at least 0.98.
    """
    return find_embedding_duplicates(
        load(spark, data_dir, "embeddings"), EmbeddingDedupConfig(cosine=0.98)
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    Adding shards requires a full reshard, so ``grown_shard`` is null.
    """
    return shard_by_bytes(load(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, using regex patterns and a tagger trained on the corpus."""
    documents = load(spark, data_dir, "documents")
    tagger = train_tagger(bootstrap_spans(documents))
    return _span_report(pii.find_personal_data(documents, tagger), pii.PATTERNS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report line counts and the remaining text's digest."""
    deduped = dedup_lines(load(spark, data_dir, "documents"), min_length=10)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, matched items and minimum edit distance."""
    scanned = find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids = F.array_distinct("leaks.item_id")
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.array_min("leaks.distance").alias("least_edits"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, using regex patterns and entropy."""
    scanned = secret_scan.find_secrets(load(spark, data_dir, "documents"))
    return _span_report(scanned, secret_scan.SECRET_PATTERNS)


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a similarity >= 0.85."""
    documents = load(spark, data_dir, "documents")
    return find_near_duplicates(documents, NearDedupConfig(words=3, similarity=0.85))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the 25% test split."""
    train_labels = load(spark, data_dir, "labels").filter(~F.expr(IS_HELD_OUT))
    return train_toxicity_model(load(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    scored = score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a scratch directory and return the records read back from it."""
    archive_dir = scratch_folder(spark, "archives")
    page_archive.archive_pages(
        load(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    responses = page_archive.read_responses(spark, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.lit("response").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
    )
    revisits = page_archive.read_revisits(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        F.lit("revisit"),
        "original_page_id",
    )
    return responses.union(revisits)


def _span_report(scanned: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return each document's match count per pattern, a digest of the matches, and all spans."""
    matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str):
        return F.size(F.filter(matches, lambda span: span.kind == kind)).cast("long")

    return scanned.select(
        "doc_id",
        *(
            count_matches(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in patterns
        ),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
