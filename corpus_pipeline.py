"""Corpus pipeline: filter, deduplicate, decontaminate and pack documents into training sequences.

Each stage takes a session, the previous stage's output and the data directory, which also contains
``labels`` and ``benchmark``. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import scratch_folder
from lexweave.llm import plans
from lexweave.llm.decontamination import drop_contaminated
from lexweave.llm.line_dedup import drop_repeated_lines
from lexweave.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from lexweave.llm.packing import pack_with_ids
from lexweave.llm.toxicity import drop_toxic
from lexweave.session import bind_to_session, clone_session
from lexweave.sources.folders import temporary_folder

# Keep Arrow batches small: executors retain the buffers used to send text to Python workers,
# and the same executors are reused across stages.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    return bind_to_session(
        clone_session(docs.sparkSession, SMALL_ARROW_BATCH_CONF), docs
    )


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null text is scored as empty."""
    docs = with_small_arrow_batches(docs)
    return drop_toxic(
        docs, plans.toxicity_model(docs.sparkSession, sf_dir), plans.TOXICITY_THRESHOLD
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that also appear in a document with a lower ID, and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty. Null text stays null.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID.

    Rows with no ID or no words are always retained.
    """
    return drop_near_duplicates(
        with_small_arrow_batches(docs), NearDedupConfig(words=5, similarity=0.8)
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a ``benchmark`` item. Rows with null or empty text are retained."""
    return drop_contaminated(
        with_small_arrow_batches(docs), plans.load(spark, sf_dir, "benchmark")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ``ids``, each with a ``sequence_id`` and ``offset``.

    Null or empty text yields a single EOS token. Use ``assemble_sequences`` to build padded rows.
    """
    packed_df = pack_with_ids(
        plans.token_pieces(with_small_arrow_batches(docs)), plans.WINDOW
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    Only the final output is retained.
    """
    docs = plans.load(spark, sf_dir, "documents")
    output_path = scratch_folder(spark, "corpus")
    with temporary_folder(spark, "stages") as staging_dir:
        stage_paths = [
            *(f"{staging_dir}/{name}" for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage), path in zip(STAGES, stage_paths):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
