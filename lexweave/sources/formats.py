"""Line-based input formats, each with its typed columns and validation rules.

Fields are tab-separated, quotes are treated as literal characters, and extra trailing fields
are ignored. Batch readers, streams and the quarantine share these definitions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.functions.hints import evaluate_once
from lexweave.functions.text import split_labels
from lexweave.operators.bayes.events import parse_event_key
from lexweave.sources.lines import assign_line_ids, read_lines, read_lines_with_origin

YEAR_PATTERN = r"\A\d{1,9}\z"
COUNT_PATTERN = r"\A\d{1,18}\z"
TWO_WORDS_PATTERN = r"\A\s*+\S++\s++\S++\s*+\z"
SCORE_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"


class RecordSpec(NamedTuple):
    """Column expressions and validation rules for a parsed line.

    ``faults`` maps error codes to failure conditions. The first match is reported.
    """

    columns: dict[str, Column]
    faults: dict[str, Column]


LineFormat = Callable[[Column], RecordSpec]
"""A function that builds a ``RecordSpec`` from a line's array of fields."""


def document(fields: Column) -> RecordSpec:
    """Parse ``doc_id TAB label,label TAB text``."""
    columns = {
        "doc_id": F.get(fields, 0),
        "labels": split_labels(F.get(fields, 1)),
        "text": F.get(fields, 2),
    }
    return RecordSpec(columns, {"short": F.size(fields) < 3})


def numbered_document(fields: Column) -> RecordSpec:
    """Parse ``doc_id TAB label,label TAB text TAB line_id``. Line IDs are assumed to be unique."""
    line_id = F.get(fields, 3).try_cast("long")
    errors = {"short": F.size(fields) < 4, "bad_line_id": line_id.isNull()}
    return RecordSpec({"line_id": line_id, **document(fields).columns}, errors)


def unigram(fields: Column) -> RecordSpec:
    """Parse ``word TAB year TAB count``."""
    year, count = F.get(fields, 1), F.get(fields, 2)
    columns = {
        "ngram": F.get(fields, 0),
        "pub_year": year.try_cast("int"),
        "n": count.try_cast("long"),
    }
    errors = {
        "short": F.size(fields) < 3,
        "bad_year": ~year.rlike(YEAR_PATTERN),
        "bad_count": ~count.rlike(COUNT_PATTERN),
    }
    return RecordSpec(columns, errors)


def bigram(fields: Column) -> RecordSpec:
    """Parse ``word SPACE word TAB year TAB count``."""
    columns, errors = unigram(fields)
    return RecordSpec(
        columns, {**errors, "not_two_words": ~columns["ngram"].rlike(TWO_WORDS_PATTERN)}
    )


def adjacency(fields: Column) -> RecordSpec:
    """Parse ``src TAB target TAB target ...``. A source node may span multiple lines."""
    src = F.get(fields, 0)
    targets = F.array_remove(F.slice(fields, 2, F.size(fields)), "")
    errors = {"short": F.size(fields) < 2, "no_source": src == ""}
    return RecordSpec({"src": src, "targets": targets}, errors)


def event_count(fields: Column) -> RecordSpec:
    """Parse ``key TAB count``, as written by the Naive Bayes count job."""
    key, count = F.get(fields, 0), F.get(fields, 1)
    errors = {
        "short": F.size(fields) < 2,
        "bad_key": ~key.startswith("Y="),
        "bad_count": ~count.rlike(COUNT_PATTERN),
    }
    return RecordSpec(
        {"event_key": key, **parse_event_key(key), "n": count.try_cast("long")}, errors
    )


def phrase_score(fields: Column) -> RecordSpec:
    """Parse ``phrase:score``. The phrase itself may contain colons."""
    line = F.array_join(fields, "\t")
    score = F.substring_index(line, ":", -1)
    phrase = F.left(line, F.length(line) - F.length(score) - 1)
    errors = {"no_colon": ~line.contains(":"), "bad_score": ~score.rlike(SCORE_PATTERN)}
    return RecordSpec({"phrase": phrase, "score": score.try_cast("double")}, errors)


def node_score(fields: Column) -> RecordSpec:
    """Parse ``node TAB score``."""
    score = F.get(fields, 1)
    errors = {"short": F.size(fields) < 2, "bad_score": ~score.rlike(SCORE_PATTERN)}
    return RecordSpec({"node": F.get(fields, 0), "p": score.try_cast("double")}, errors)


def with_fields(lines: DataFrame) -> DataFrame:
    """Drop empty lines and split the rest on tabs into a ``fields`` array column."""
    return lines.filter(F.col("line") != "").withColumn(
        "fields", evaluate_once(F.split("line", "\t"))
    )


def first_validation_error(spec: RecordSpec) -> Column:
    """Return the first matching error code, or null if the line is valid."""
    return F.coalesce(
        *[F.when(condition, code) for code, condition in spec.faults.items()]
    )


def parse(
    lines: DataFrame,
    line_format: LineFormat,
    drop_malformed: bool = False,
    exempt: Column | bool = False,
) -> DataFrame:
    """Replace ``line`` with the format's typed columns in a batch or streaming DataFrame.

    Empty lines are skipped. A malformed line fails the query unless ``drop_malformed`` is set.
    Lines matching ``exempt`` bypass validation.
    """
    spec = line_format(F.col("fields"))
    error = first_validation_error(spec)
    is_accepted = error.isNull() | exempt
    if not drop_malformed:
        message = F.format_string("malformed line (%s): %.200s", error, "line")
        is_accepted = F.assert_true(is_accepted, message).isNull()
    parsed_columns = [column.alias(name) for name, column in spec.columns.items()]
    passthrough_columns = [name for name in lines.columns if name != "line"]
    return (
        with_fields(lines)
        .filter(is_accepted)
        .select(*parsed_columns, *passthrough_columns)
    )


def read_records(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    drop_malformed: bool = False,
) -> DataFrame:
    """Read the text files at ``path`` as typed records."""
    return parse(read_lines(spark, path), line_format, drop_malformed)


def read_documents(
    spark: SparkSession, path: str, drop_malformed: bool = False, numbered: bool = False
) -> DataFrame:
    """Read labelled documents, each with a unique ``line_id``.

    If ``numbered`` is set, the ID comes from the fourth field. Otherwise it is the document's
    position across all files, ordered by file name. IDs are deterministic for the same files.
    """
    if numbered:
        return read_records(spark, path, numbered_document, drop_malformed)
    return assign_line_ids(
        parse(read_lines_with_origin(spark, path), document, drop_malformed)
    )[0]


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct lines verbatim into a ``word`` column. A blank line becomes an empty string."""
    return read_lines(spark, path).select(F.col("line").alias("word")).distinct()


def read_phrase_weights(
    spark: SparkSession, path: str, drop_malformed: bool = False
) -> DataFrame:
    """Read phrase scores, deduplicated to one ``weight`` per ``phrase`` for a word cloud.

    Different word pairs can produce the same phrase. The minimum score is kept, which is the
    last occurrence in a list sorted by descending score.
    """
    scores = read_records(spark, path, phrase_score, drop_malformed)
    return scores.groupBy("phrase").agg(F.min("score").alias("weight"))
