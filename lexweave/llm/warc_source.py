"""The ``warc`` Python data source for reading and writing web archives.

The reader parses each record's header first and evaluates the pushed-down predicates against it.
The content block is read only for matching records, and only as far as the selected columns need.
"""

from __future__ import annotations

import io
import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexweave.llm.warc_format import Record, encode_record, scan_records

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HEADER_COLUMNS = dict.fromkeys(FIELDS, "string") | {
    "content_length": "long",
    "file": "string",
    "offset": "long",
}
COLUMNS = HEADER_COLUMNS | {
    "headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}

FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
TASK_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20
HEADER_BYTES = 1024
BUFFER_BYTES = 2**16
ROWS_PER_BATCH = 256


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | None = None,
    partition_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read records from a plain or gzipped WARC file, or from all files under a directory.

    Predicates in ``where`` on ``HEADER_COLUMNS`` are evaluated before the content block is read,
    and payloads are decoded only if ``columns`` includes ``payload``. Missing fields are null and
    ``headers`` keys are lowercase. An empty directory yields no rows; a corrupt file fails the
    read. As a side effect, this enables filter pushdown for Python data sources on the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    records = (
        spark.read.format(WarcSource.name())
        .schema(_schema_ddl(columns))
        .options(
            partition_bytes=partition_bytes,
            n_cores=spark.sparkContext.defaultParallelism,
        )
        .load(path)
        .filter(F.lit(True) if where is None else where)
    )
    # Spark 4.1 shares pushed filters across all queries on a loaded source, so one query's filter
    # could drop another's rows. A nondeterministic column blocks pushdown of any later filter.
    guarded = records.withColumn("_fence", F.spark_partition_id()).filter(
        F.col("_fence") >= 0
    )
    return guarded.drop("_fence")


def write_warc(
    records: DataFrame, folder: str, compress: bool = True, file_bytes: int = TASK_BYTES
) -> None:
    """Append records to a directory as WARC files, ignoring columns that are not in ``COLUMNS``.

    Null fields are omitted and a null payload is written as empty. Files are renamed to their
    final names only after all tasks succeed, so task retries do not duplicate records.
    """
    records.sparkSession.dataSource.register(WarcSource)
    cols = [
        F.col(name).cast(dtype)
        for name, dtype in COLUMNS.items()
        if name in records.columns
    ]
    writer = records.select(*cols).write.format(WarcSource.name()).mode("append")
    with _use_active_session(records.sparkSession):
        writer.options(compress=compress, file_bytes=file_bytes).save(folder)


class WarcSource(ds.DataSource):
    """WARC data source. Prefer ``read_warc`` and ``write_warc``, which set its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema_ddl(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", TASK_BYTES))
        n_cores = int(self.options.get("n_cores", 1))
        return WarcReader(self.options["path"], schema.names, partition_bytes, n_cores)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten")
        compress = self.options.get("compress", "true") == "true"
        file_bytes = int(self.options.get("file_bytes", TASK_BYTES))
        return WarcWriter(self.options["path"], compress, file_bytes)


@dataclass
class WarcReader(ds.DataSourceReader):
    path: str
    columns: Sequence[str]
    partition_bytes: int
    n_cores: int
    filters: Sequence[ds.Filter] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack whole files into partitions, largest first."""
        files = _list_archives(*_resolve_path(self.path))
        target_bytes = min(
            self.partition_bytes, sum(info.size for info in files) / self.n_cores
        )
        groups, n_bytes = [[]], 0
        for file in sorted(files, key=lambda info: (-info.size, info.path)):
            if groups[-1] and n_bytes + file.size > target_bytes:
                groups.append([])
                n_bytes = 0
            groups[-1].append(file.path)
            n_bytes += file.size
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        types = {
            "long": pa.int64(),
            "map<string, string>": pa.map_(pa.string(), pa.string()),
        }
        schema = pa.schema(
            {name: types.get(COLUMNS[name], COLUMNS[name]) for name in self.columns}
        )
        rows, n_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            n_bytes += HEADER_BYTES + len(row.get("payload", b""))
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, paths: Sequence[str]) -> Iterator[dict]:
        file_system, _ = _resolve_path(self.path)
        for path in paths:
            with io.BufferedReader(
                file_system.open_input_file(path), BUFFER_BYTES
            ) as file:
                try:
                    yield from filter(
                        None, (self._row(rec, path) for rec in scan_records(file))
                    )
                except ValueError as error:
                    raise ValueError(f"{path}: {error}") from error

    def _row(self, record: Record, path: str) -> dict | None:
        headers = dict(record.fields)
        row = {
            column: headers.pop(field.lower(), None) for column, field in FIELDS.items()
        }
        length = int(headers.pop("content-length"))
        row.update(
            content_length=length, file=path, offset=record.offset, headers=headers
        )
        if not all(_evaluate_filter(predicate, row) for predicate in self.filters):
            return None
        if "http_head" in self.columns or "payload" in self.columns:
            row["http_head"] = record.http_head()
        if "payload" in self.columns:
            row["payload"] = record.read()
        return row


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages files with an underscore prefix, hiding them from readers until commit."""

    folder: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, folder = _resolve_path(self.folder)
        names, n_bytes = [], self.file_bytes
        with ExitStack() as stack:
            for record in self._encoded(iterator):
                if n_bytes >= self.file_bytes:
                    stack.close()
                    file_system.create_dir(folder)
                    names.append(f"part-{uuid.uuid4().hex}.warc{'.gz' * self.compress}")
                    staging_path = f"{folder}/_{names[-1]}"
                    stream = file_system.open_output_stream(
                        staging_path, None, BUFFER_BYTES
                    )
                    file, n_bytes = stack.enter_context(stream), 0
                n_bytes += file.write(record)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, folder = _resolve_path(self.folder)
        file_system.create_dir(folder)
        for name in (name for message in messages for name in message.names):
            file_system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        parts = (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(ROWS_PER_BATCH)
        )
        for row in (row for part in parts for row in part.to_pylist()):
            column_fields = {field: row.get(column) for column, field in FIELDS.items()}
            fields = column_fields | dict(row.get("headers") or ())
            block = (row.get("http_head") or b"") + (row.get("payload") or b"")
            non_null_fields = {
                name: value for name, value in fields.items() if value is not None
            }
            yield encode_record(non_null_fields, block, self.compress)


@contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the current thread's active session.

    Writers look up Python data sources in the active session, not in the DataFrame's session.
    """
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(previous.get() if previous.isDefined() else None)


def _schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _resolve_path(path: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    if not re.match(r"\w+:", path):
        return pafs.LocalFileSystem(), os.path.abspath(path)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path).rstrip("/"))


def _list_archives(file_system: pafs.FileSystem, path: str) -> list[pafs.FileInfo]:
    if (path_info := file_system.get_file_info(path)).is_file:
        return [path_info]
    entries = file_system.get_file_info(pafs.FileSelector(path, recursive=True))
    hidden_re = re.compile("/[_.]")
    return [
        info
        for info in entries
        if info.is_file and not hidden_re.search(info.path, len(path))
    ]


def _is_header_filter(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(
        predicate, (*FILTER_OPERATORS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return is_supported and predicate.attribute[0] in HEADER_COLUMNS


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None
        else FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )
