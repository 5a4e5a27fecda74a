"""Versioned Parquet tables with crash-safe incremental updates.

Each update is written to a new folder and is committed only once Spark adds the success marker.
Updates are tagged with the input that produced them, which makes replays idempotent. Nothing is
overwritten, so readers can run concurrently with the single writer.

All versions are retained unless the session sets ``spark.lexweave.supersededVersions``. A writer
then deletes the data files of superseded versions beyond that limit, but only those it wrote.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lexweave.session import create_empty_df, get_retained_versions
from lexweave.sources.folders import (
    list_dir,
    is_complete,
    delete_part_files,
    get_folder_size,
)

FULL, CHANGES = "full", "changes"
_TAG_PATTERN = r"[A-Za-z0-9.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)_({FULL}|{CHANGES})_({_TAG_PATTERN})_[0-9a-f]+"
)


class Version(NamedTuple):
    """A committed update. Versions are numbered from 1 in write order."""

    number: int
    kind: str
    tag: str
    folder: str


class VersionedTable:
    """A table with the DDL ``schema``, stored as a series of tagged versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._complete: dict[str, Version] = {}
        self._written: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        for name in set(list_dir(self.spark, self.root)) - self._complete.keys():
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            folder = f"{self.root}/{name}"
            if match and is_complete(self.spark, folder):
                self._complete[name] = Version(
                    int(match[1]), match[2], match[3], folder
                )
        return sorted(self._complete.values())

    def live_versions(self) -> list[Version]:
        """Return the latest full snapshot and subsequent deltas. Older versions are superseded."""
        versions = self.versions()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.kind == FULL
        ]
        return versions[max(snapshot_indices, default=0) :]

    def has(self, tag: str) -> bool:
        """Return whether the input identified by ``tag`` has already been applied."""
        return any(version.tag == tag for version in self.versions())

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions, defaulting to the live versions."""
        if versions is None:
            versions = self.live_versions()
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[v.folder for v in versions]
        )

    def replace(self, tag: str, df: DataFrame) -> None:
        """Replace the table contents with ``df``, unless ``tag`` has already been applied."""
        self._write(FULL, tag, df)

    def append(self, tag: str, df: DataFrame) -> None:
        """Append ``df`` to the table, unless ``tag`` has already been applied."""
        self._write(CHANGES, tag, df)

    def _write(self, kind: str, tag: str, df: DataFrame) -> None:
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"a tag is made of letters, digits, dots and hyphens, not {tag!r}"
            )
        versions = self.versions()
        if any(version.tag == tag for version in versions):
            return
        version_number = versions[-1].number + 1 if versions else 1
        folder = f"{self.root}/{version_number:08d}_{kind}_{tag}_{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        if not is_complete(self.spark, folder):
            raise OSError(
                f"{folder} got no success marker; the output committer must write one"
            )
        self._written.append(Version(version_number, kind, tag, folder))
        self._empty_outdated([*versions, self._written[-1]])

    def _empty_outdated(self, versions: Sequence[Version]) -> None:
        n_retained = get_retained_versions(self.spark)
        snapshot_numbers = [
            version.number for version in versions if version.kind == FULL
        ]
        if n_retained is not None and len(snapshot_numbers) > n_retained:
            while self._written[0].number < snapshot_numbers[-1 - n_retained]:
                delete_part_files(self.spark, self._written.pop(0).folder)


class MergedTable(VersionedTable):
    """A keyed merge-on-read table whose upsert cost scales with the changes, not the table size.

    ``combine`` reduces any DataFrame with this schema to one row per key. Changes are appended
    as deltas and combined on read. Once they outgrow the latest snapshot, the next merge compacts
    the table into a new snapshot, which keeps write amplification low.
    """

    MIN_VERSIONS_TO_COMPACT = 6

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root, schema)
        self.combine = combine

    def current(self) -> DataFrame:
        """Return the current table state, with one row per key."""
        return self.combine(self.read())

    def merge(self, tag: str, changes: DataFrame) -> None:
        """Upsert ``changes`` into the table, unless ``tag`` has already been applied."""
        if self._needs_compacting():
            self.replace(tag, self.combine(self.read().unionByName(changes)))
        else:
            self.append(tag, changes)

    def _needs_compacting(self) -> bool:
        live = self.live_versions()
        if len(live) < self.MIN_VERSIONS_TO_COMPACT:
            return False
        base_size, *delta_sizes = [
            get_folder_size(self.spark, version.folder) for version in live
        ]
        return sum(delta_sizes) >= base_size
