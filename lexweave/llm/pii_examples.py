"""Generate synthetic training data for the PII tagger when a corpus has no labelled spans.

Corpus excerpts are labelled with the regex patterns. Synthetic PII in other formats and hard
negatives (values that only resemble PII) are inserted between their words.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_metrics
from lexweave.llm import pii
from lexweave.llm.documents import bounded_sample, sanitized_text
from lexweave.llm.spans import SPANS_SCHEMA, Span, coverage_mask, spans_to_arrow
from lexweave.llm.tagger import Tagger
from lexweave.llm.tagger_training import Example, TrainingConfig, fit_tagger

# Placeholders: # is a digit, ^ a hex digit, ~ a word, B an IPv4 octet and T a top-level domain.
PII_TEMPLATES = {
    "email": [
        "~@~.T",
        "~.~@~.T",
        "~.##@~#.~.T",
        "~_~##@~.T",
        "~ @ ~.T",
        "~.~ @ ~.T",
        "~(at)~.T",
        "~.~[at]~.T",
        "~ [at] ~ [dot] T",
        "~.~ [at] ~ [dot] T",
        "~## (at) ~ (dot) T",
        "~[at]~[dot]T",
    ],
    "ip": [
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2###:^^^:^^^^::^^^:^^^^",
        "fe80::^^^^:^^^:^^^^:^^^^",
        "2###:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
        "####/####/####/####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "(###) ### ####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "### #### ####",
        "## ## ## ## ##",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "#",
    "##",
    "###",
    "####",
    "######",
    "#.#",
    "#.##.#",
    "v#.#.##",
    "##.##%",
    "$#,###.##",
    "#,###,###",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-##-## ##:##:##",
    "####-####",
    "(####)",
    "[##]",
    "(~)",
    "[~]",
    "###-###",
    "ISBN ###-#-##-######-#",
    "@~",
    "~ @ ~",
    "~ at ~",
    "~.T",
    "www.~.T",
    "https://~.T/~/####",
    "~_~.~",
    f'~ = "{"^" * 40}"',
    "^^^^^^^^-^^^^-^^^^-^^^^",
]
# Sampling weights for the (prefix, suffix) delimiters around an inserted value.
DELIMITER_WEIGHTS = {
    ("", " "): 12,
    ("", ". "): 3,
    ("", ", "): 3,
    ("", "\n"): 2,
    ("(", ") "): 1,
    ("<", "> "): 1,
    ('"', '" '): 1,
}
TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io", "de", "fr", "es"]

EXCERPT_LENGTH = 240
INSERTS_PER_EXAMPLE = 4


def bootstrap_spans(documents: DataFrame, n_examples: int = 6_000) -> DataFrame:
    """Generate about ``n_examples`` training rows with ``text`` and ``spans`` columns.

    At most ``n_examples`` documents are sampled. Excerpts from a small corpus are reused, and an
    empty corpus yields no rows.
    """
    id_hash = F.xxhash64("doc_id")
    start = (
        F.pmod(
            id_hash, F.greatest(F.length(sanitized_text()) - EXCERPT_LENGTH, F.lit(1))
        )
        + 1
    )
    excerpt = F.substring(sanitized_text(), start.cast("int"), F.lit(EXCERPT_LENGTH))
    excerpts = documents.select(id_hash.alias("seed"), excerpt.alias("text"))
    sample = checkpoint_frame(
        bounded_sample(excerpts, documents.count(), n_examples, F.col("seed"))
    )
    n_repeats = n_examples // max(1, sample.count())

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [(row["text"], Random(row["seed"])) for row in batch.to_pylist()]
            texts, spans = zip(
                *(synthesize_example(*row) for row in rows for _ in range(n_repeats))
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": spans_to_arrow(spans)}
            )

    return sample.mapInArrow(generate_examples, f"text string, spans {SPANS_SCHEMA}")


def train_tagger(
    labelled: DataFrame,
    kinds: Sequence[str] = pii.KINDS,
    config: TrainingConfig = TrainingConfig(),
    max_characters: int = 4_000_000,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans (kind, start, end)``.

    Rows may be synthetic or hand-labelled, and are sampled down to roughly ``max_characters`` at
    most. Null spans and kinds not in ``kinds`` are ignored. A tagger trained without any spans
    predicts none.
    """
    rows = labelled.select(sanitized_text().alias("text"), "spans")
    rows, metrics = checkpoint_with_metrics(rows, size=F.sum(F.length("text") + 1))
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**32)) / 2**32
    sample = rows.filter(
        hash_fraction * (metrics["size"] or 0) <= max_characters
    ).distinct()
    examples = []
    for text, spans in sample.collect():
        span_tuples = [
            (span.kind, span.start, span.end) for span in spans or [] if span
        ]
        examples.append(
            (text, [Span(*fields) for fields in span_tuples if None not in fields])
        )
    return fit_tagger(sorted(examples), kinds, config)


def synthesize_example(excerpt: str, rng: Random) -> Example:
    """Insert synthetic values into an excerpt and return the text with all its PII spans."""
    words = excerpt.split(" ")
    vocabulary = re.findall("[a-z]{2,12}", excerpt.lower())
    vocabulary += [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in range(3, 12)
    ]
    insert_positions = sorted(
        rng.sample(range(len(words) + 1), min(len(words), INSERTS_PER_EXAMPLE))
    )
    text, spans = "", []
    for start, end in zip([0, *insert_positions], insert_positions):
        text += "".join(f"{word} " for word in words[start:end])
        kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.55 else None
        value = fill_template(
            rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES),
            vocabulary,
            rng,
        )
        prefix, suffix = rng.choices([*DELIMITER_WEIGHTS], DELIMITER_WEIGHTS.values())[
            0
        ]
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix
    text += " ".join(words[insert_positions[-1] :])
    matches = [span for pattern in pii.PATTERNS for span in pattern.find(text)]
    covered = coverage_mask(len(text), spans)
    return text, spans + [
        span for span in matches if not covered[span.start : span.end].any()
    ]


def fill_template(template: str, vocabulary: Sequence[str], rng: Random) -> str:
    """Fill a template's placeholders with random values, uppercasing 5% of the results."""
    choices = {
        "#": string.digits,
        "^": string.hexdigits[:16],
        "~": vocabulary,
        "B": range(256),
        "T": TOP_LEVEL_DOMAINS,
    }
    value = re.sub(
        r"[#^~]|\b[BT]\b", lambda match: str(rng.choice(choices[match[0]])), template
    )
    return value.upper() if rng.random() < 0.05 else value
