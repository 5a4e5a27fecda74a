"""Folder utilities for Hadoop-compatible file systems."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lexweave.lineage import scratch_folder

# Spark writes this marker after all other output files have been committed.
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_part_files(spark: SparkSession, folder: str) -> None:
    """Delete the part files of a folder created by this run, keeping its success marker."""
    for name in list_dir(spark, folder):
        if name.startswith("part-"):
            fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
            fs.delete(hadoop_path, False)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, randomly named scratch folder and delete it on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def validate_output_path(
    spark: SparkSession, folder: str, replace: bool, partition_by: Sequence[str] = ()
) -> None:
    """Raise ``FileExistsError`` unless ``folder`` is safe to write to.

    A non-empty folder is accepted only if ``replace`` is set and it contains only Spark output.
    This prevents data loss from a mistyped path. Long-running jobs call this first to fail fast.
    """
    names = list_dir(spark, folder)
    if names and not replace:
        raise FileExistsError(
            f"{folder} is not empty, and replacing it was not asked for"
        )
    output_prefixes = (
        "part-",
        ".part-",
        "_",
        "._",
        *(f"{column}=" for column in partition_by),
    )
    unexpected = sorted(name for name in names if not name.startswith(output_prefixes))
    if unexpected:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected[0]!r}"
        )


def resolve_save_mode(
    spark: SparkSession, folder: str, replace: bool, partition_by: Sequence[str] = ()
) -> str:
    """Check ``folder`` with ``validate_output_path`` and return the Spark save mode to use."""
    validate_output_path(spark, folder, replace, partition_by)
    return "overwrite" if list_dir(spark, folder) else "append"
