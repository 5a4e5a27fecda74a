"""Small synthetic test tables that cover edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexweave.session import BROADCAST_BYTES, HOT_KEY_ROWS
from lexweave.sources.tables import SCHEMAS

# Force small inputs through the large-scale code paths: disable broadcasts and salt keys.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
}
WORDS = "the the the apple Apple pie tree war Aa BB big x_1 42".split()
PAGE_TITLES = [
    "Hub",
    "hub",
    "A, b",
    "C:(d)",
    'E"',
    "Ünï",
    "\U0001f600",
    "\uff5e",
    *"FGHIJKLMNOPQ",
]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (field, _ARROW_TYPES[dtype])
            for field, dtype in map(str.split, ddl.split(","))
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_text(path: Path, *lines: str) -> str:
    """Write lines to a file, creating parent directories, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_text(output_dir: Path | str) -> list[str]:
    """Read all lines from the Spark part files in a directory, in filename order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    edge_case_counts = [
        (None, 1960, 3, 1),
        ("pie tree", None, 3, 1),
        ("pie tree", 1960, None, 2),
        ("pie", 1960, -1, 2),
        ("", 1970, 2, 5),
        ("zero only", 0, 0, 5),
        ("war", -5, 7, 5),
        (" apple\x0b\x0cpie ", 1990, 2**33, 1),
        ("apple\xa0pie", 1960, 9, 1),
        ("a b c", 9999, 9, 2),
        ("a-b c:d", 1960, 4, 2),
        ("a b-c:d", 1980, 1, 2),
        ('"é\u2028 \x85', 1960, 4, 5),
    ]

    def make_ngram_counts(n_words: int, n_rows: int) -> list[tuple]:
        years = [1960, 1961, 1970, 1990]
        deliveries = [1, 2, 5]
        return 2 * edge_case_counts + [
            (
                _make_random_text(rng, n_words),
                rng.choice(years),
                rng.randrange(20),
                rng.choice(deliveries),
            )
            for _ in range(n_rows)
        ]

    return {
        "train_docs": _documents(rng, 60),
        "test_docs": _documents(rng, 20),
        "documents": [(0, None, "en"), (-5, "!!!", "de"), (-1, "unlabelled", None)]
        + [
            (doc_id, _make_random_text(rng, 6), rng.choice(["en", "a,b", ""]))
            for doc_id in range(1, 40)
        ],
        "label_dictionary": [(7, "Folk"), (-2, "Bird"), (3, "Unused"), (4, " misc")],
        "unigram_counts": make_ngram_counts(1, 60),
        "bigram_counts": make_ngram_counts(2, 200),
        "stop_words": [("the",), ("the",), ("",), ("pie ",), ("BIG",)],
        "topic_words": [("apple",), ("apple",), ("the",), ("nowhere",), ("c:d",)],
        "adjacency": _adjacency(rng),
        "community_requests": [
            (9, "F", 30),
            (-3, "F", None),
            (4, "Hub", None),
            (5, "unknown", None),
            (6, "G", 1),
            (7, "Sink", 50),
            (8, "Loop", None),
        ],
        "raw_lines": [(line_id, *row) for line_id, row in enumerate(_RAW_LINES)],
    }


def _make_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def _documents(rng: random.Random, n_random_docs: int) -> list[tuple]:
    rows = [
        (None, "Folk", "apple"),
        ("F", None, "apple"),
        ("G", "Folk", None),
        ("", "", ""),
        ("H", "", "unlabelled words"),
        ("I", "Mute", "!!! é \U0001f600"),
        ("J", "Folk,Folk,,Bird,", "Don't stop-me, café\x0ba_b\xa0c\x0c42 \u212a\u0130"),
        ("K", " misc,folk,*,W=x", "polygenelubricants " + "y" * 3000),
    ]
    label_lists = ["Folk", "Folk", "Bird", "Folk,Bird", "Other"]
    for _ in range(n_random_docs):
        page = "Hub" if rng.random() < 0.3 else rng.choice(PAGE_TITLES)
        rows.append(
            (page, rng.choice(label_lists), _make_random_text(rng, rng.randrange(1, 9)))
        )
    line_ids = rng.sample(range(-1500, 2500), len(rows))
    return [
        (line_id, *row, rng.choice([1, 2, 5])) for line_id, row in zip(line_ids, rows)
    ]


def _adjacency(rng: random.Random) -> list[tuple]:
    rows = [
        (None, ["F"], 1),
        ("", ["F"], 1),
        ("Bare", None, 1),
        ("Sink", [], 1),
        ("Blank", ["", None], 1),
        ("Loop", ["Loop"], 1),
        ("F", ["F", "G", "G", "", None, "Sink", "Late"], 1),
        ("F", ["H"], 2),
        ("Late", ["F"], 5),
        ("Hub", PAGE_TITLES, 1),
        ("Hub", PAGE_TITLES[:9], 2),
    ]
    return rows + [
        (page, [*rng.sample(PAGE_TITLES, 3), "Hub"], 1) for page in PAGE_TITLES[1:]
    ]


_RAW_LINES = [
    ("docs", 'A\tx,,y,\t"text \\ here\textra'),
    ("docs", "\t\t"),
    ("docs", "A\tx"),
    ("docs", "A\tx\tone\rB\ty\ttwo\r"),
    ("docs", ""),
    ("docs", "\r"),
    ("unigrams", "\t0007\t999999999999999999"),
    ("unigrams", "w\t+1960\t1"),
    ("unigrams", "w\t1960\t1\x85"),
    ("unigrams", "w\t1960\t\u0664"),
    ("unigrams", "w\t1234567890\t1"),
    ("bigrams", " a  b \t1960\t1\tmore"),
    ("bigrams", "a\xa0b\t1960\t1"),
    ("bigrams", "a b c\t1960\t-1"),
    ("graph", "A\tB\t\tB\tA"),
    ("graph", "A\t"),
    ("graph", "\tB"),
    ("graph", "A B"),
    ("007", "anything"),
    ("a/b=c", "anything"),
    ("", "anything"),
]
