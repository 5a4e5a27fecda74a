"""Small test corpora. All words, personal data and credentials are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_rows, to_sorted_rows

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """row _row key _key _salt _key_weight keep fate value range shard slot score spans leaks
node digest component component_id kept n_lines kept_text line position length size toxic grams
count offset sequence_id rank piece payload original width cells tile a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an be ci do en fu ga he is jo ka le mi no op qu ra se ti un".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def table(spark: SparkSession, rows, schema: pa.Schema = DOCUMENTS) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(df: DataFrame, but=()) -> None:
    names = [name for name in CONFLICTING_COLUMNS if name not in but]
    assert {row[name] for row in df.collect() for name in names} == {"extra"}
    assert len(set(df.columns)) == len(df.columns)


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, very long and non-ASCII texts; IDs may be null, negative or duplicate."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "\n".join(generate_text(seed, 60) for seed in range(1000, 3000))),
        (5, "Grüße aus 東京 🙂 und İstanbul\r\n\x00\x01 <|endoftext|> it's"),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 40)),
        (7, generate_text(8, 40)),
        (None, generate_text(9, 40)),
        (None, None),
        (-(2**63), "word"),
        (2**63 - 1, "WORD"),
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, to_sorted_rows(expected))
