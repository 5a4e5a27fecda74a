import random
import string

from lexweave.llm.line_dedup import dedup_lines, drop_repeated_lines, build_keep_bitmaps
from lexweave.session import settings_changed
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "kept_text"]


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)

    min_doc_ids = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                min_doc_ids[normalize(line)] = min(
                    doc_id, min_doc_ids.get(normalize(line), doc_id)
                )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or min_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_removes_duplicate_lines_across_documents(spark):
    rows = [
        (2, "All rights reserved\nshort\nÉcole normale\nall rights reserved"),
        (5, "  ALL RIGHTS RESERVED\r\nshort\nécole normale\nits own line here\n"),
        (9, "its own line here"),
    ]
    assert_rows(
        dedup_lines(table(spark, rows)).select(RESULT_COLUMNS),
        [
            (2, 4, 0, rows[0][1]),
            (5, 5, 1, "short\nécole normale\nits own line here\n"),
            (9, 1, 1, ""),
        ],
    )


def test_deduplicates_lines_across_range_partitions_and_arrow_batches(spark):
    rng = random.Random(0)
    line_pool = ["a line on every page"] * 30 + [
        generate_text(seed, 3) for seed in range(40)
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=6)))
        for doc_id in rng.sample(range(999), 300)
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings_changed(spark, small_batch_conf):
        assert_rows(
            dedup_lines(table(spark, rows)).select(RESULT_COLUMNS),
            brute_force_line_dedup(rows),
        )


def test_edge_case_rows_match_brute_force(spark, at_both_sizes):
    rows = [
        *make_edge_case_documents(),
        (
            0,
            f"{generate_text(1063, 60)}\n{generate_text(2500, 60)}\n{generate_text(8, 40)}",
        ),
    ]
    rows += [(None, generate_text(6, 40)), (8, generate_text(9, 40))]
    deduped_df = dedup_lines(with_conflicting_columns(table(spark, rows)))
    assert_rows(deduped_df.select(RESULT_COLUMNS), brute_force_line_dedup(rows))
    assert_extra_columns_preserved(deduped_df, but=RESULT_COLUMNS)


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = [generate_text(seed, 4) for seed in range(1000)]
    rows = [(1, f"{lines[3]}\n{lines[703]}"), (2, "\n".join(lines))]
    (bitmap,) = build_keep_bitmaps(table(spark, rows)).collect()
    assert bitmap.row.doc_id == 2
    assert [tuple(entry) for entry in bitmap.keep] == [(0, ~(1 << 3)), (9, 2**63 - 1)]


def test_drop_repeated_lines_preserves_rows_and_null_texts(spark):
    rows = [(1, "a shared line"), (2, "a shared line"), (3, None)]
    assert_rows(drop_repeated_lines(table(spark, rows)), [rows[0], (2, ""), rows[2]])
