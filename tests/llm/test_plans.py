"""End-to-end tests of the plans and the corpus pipeline on a directory of input tables."""

import os
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lexweave.llm import plans, plans_sql
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    assert_matches_sql,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
SQL_BY_PLAN = {
    plans.repeated_lines: plans_sql.REPEATED_LINES,
    plans.text_groups: plans_sql.TEXT_GROUPS,
    plans.embedding_groups: plans_sql.EMBEDDING_GROUPS,
    plans.archived_pages: plans_sql.ARCHIVED_PAGES,
}
PLANS_WITHOUT_SQL = [
    plans.shard_layout,
    plans.personal_data,
    plans.secrets,
    plans.benchmark_leaks,
]
PLANS_WITHOUT_SQL += [plans.packed_pieces, plans.toxicity_scores, corpus_pipeline.run]

# One test case per pipeline stage. The toxic word, email address and password are synthetic.
TEST_CASE_TEXTS = {
    1000: f"{generate_text(1000, 99)}\nSubscribe to our newsletter",
    1001: f"{generate_text(1001, 30)} grumbit",
    1002: f"subscribe to our newsletter\n{generate_text(1002, 3000)}",
    1003: replace_random_words(generate_text(1000, 99), 1, 0),
    1004: f"{generate_text(1004, 30)} {replace_random_words(generate_text(77, 30), 2, 0)}",
    1005: None,
    1006: "é a@example.com password=hunter2hunter2",
}
LABELLED_TEXTS = {
    doc_id: generate_text(doc_id, 20) + " grumbit" * (doc_id % 5 == 0)
    for doc_id in range(100, 400)
}


def write_tables(data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=(LABELLED_TEXTS | TEST_CASE_TEXTS).items(),
        labels=[(doc_id, int(doc_id % 5 == 0)) for doc_id in LABELLED_TEXTS],
        benchmark=[(7, generate_text(77, 30))],
        embeddings=[(i, [1.0, i / 8, 0.0], i // 6) for i in range(9)] + [(9, None, 1)],
        pages=[(i, None, generate_text(i % 2, 5 + i // 4 * 40)) for i in range(8)]
        + [(8, "u", None)],
    )


@pytest.mark.parametrize("tables", ["small_tables", "planted_tables"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plans_match_reference_sql(spark, request, plan, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, data_dir), SQL_BY_PLAN[plan], data_dir)


@pytest.mark.parametrize("plan", [*SQL_BY_PLAN, *PLANS_WITHOUT_SQL])
def test_empty_tables_produce_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path)).collect() == []


def test_span_reports_include_match_counts_and_digest(spark, planted_tables):
    report_df = plans.secrets(spark, planted_tables).filter("doc_id >= 1005")
    digest_matches = F.col("base_sha256") == F.sha2("spans", 256)
    assert_rows(
        report_df.select(
            "doc_id", "n_assign", "n_access", "n_hex", digest_matches, "spans"
        ),
        [(1005, 0, 0, 0, True, ""), (1006, 1, 0, 0, True, "assign:16:39")],
    )


def test_detects_held_out_toxic_documents(spark, medium_tables):
    scores_df = plans.toxicity_scores(spark, medium_tables).filter("held_out")
    rows = scores_df.join(
        plans.load(spark, medium_tables, "labels"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) >= 0.7


def test_pipeline_applies_every_stage(spark, planted_tables):
    expected_texts = {
        doc_id: text for doc_id, text in LABELLED_TEXTS.items() if doc_id % 5
    }
    expected_texts |= {
        1000: TEST_CASE_TEXTS[1000],
        1002: generate_text(1002, 3000),
        1005: "",
        1006: TEST_CASE_TEXTS[1006],
    }
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in expected_texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            piece_bytes = struct.pack(f"<{len(piece)}I", *piece)
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(piece_bytes),
                    len(token_ids),
                    piece_bytes,
                )
            )
    assert_rows(
        corpus_pipeline.run(spark, planted_tables).drop("sequence_id", "offset"),
        expected,
    )


def test_benchmark_fragments_left_by_line_dedup_are_not_packed(spark, tmp_path):
    line_lengths = {1: (33, 18, 3), 2: (4, 30, 9)}
    items = {
        i: "\n".join(generate_text(100 * i + n_words, n_words) for n_words in lengths)
        for i, lengths in line_lengths.items()
    }
    contaminated_docs = [
        (i, f"{generate_text(i, 40)} {items[i % 2 + 1]} {generate_text(i + 50, 40)}")
        for i in range(6)
    ]
    documents = [*contaminated_docs, (9, generate_text(9, 80))]
    data_dir = write_tables(tmp_path, documents=documents, benchmark=items.items())
    assert_rows(corpus_pipeline.run(spark, data_dir).select("doc_id"), [(9,)])


def test_stages_pass_through_edge_case_rows_and_extra_columns(
    spark, planted_tables, tmp_path
):
    rows = make_edge_case_documents()
    documents_df = with_conflicting_columns(table(spark, rows)).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, planted_tables).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        assert documents_df.dtypes == expected_dtypes
    assert_rows(documents_df.select("doc_id", "text"), rows[:6] + rows[7:-1])
    corpus.assert_extra_columns_preserved(documents_df)
    assert (
        corpus_pipeline.packed(spark, documents_df, planted_tables)
        .filter("start = 0")
        .count()
        == 11
    )
