"""Versioned tables with atomic commits, safe against failed or retried writes.

Overwriting a folder in place loses the existing rows if the job fails midway. Instead, every write goes to a new
numbered subfolder, a *version*, which becomes visible only once it contains an empty commit marker file:

    serving/expenses/00000001/_COMMITTED
    serving/expenses/00000002-batch-7/_COMMITTED
    serving/expenses/00000003-batch-8/              (uncommitted, ignored)

A version may have a label, which lets a job detect that it has already applied an update. Versions from earlier
runs are never deleted. A table must have only one writer at a time.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.core.storage import SharedPath, create_empty_dataframe, materialized
from quarterbook.core.tuning import rebalance_for_write
from quarterbook.functions.periods import period_partition

COMMIT_MARKER = "_COMMITTED"
_SINCE_MARKER = "_SINCE_"

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})(?:-(?P<label>[\w.-]+))?", re.ASCII
)

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    folder: str
    number: int
    label: str | None


@dataclass(frozen=True)
class Table(ABC):
    """Base class for versioned tables. Subclasses define which versions make up the current rows."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def versions(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return filter(self._is_committed, self._written_versions())

    def current_label(self) -> str | None:
        """Return the label of the latest committed version."""
        return next((version.label for version in self.versions()), None)

    def current_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version.number for version in self.versions()), 0)

    @abstractmethod
    def live_folders(self) -> list[str]:
        """Return the folders that contain the table's current rows."""

    def read(self) -> DataFrame:
        return self.read_folders(*self.live_folders())

    def superseded(self) -> list[str]:
        """Return the version folders that precede the latest commit and contain no current rows."""
        latest_number = self.current_number()
        live_names = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for folder in self.live_folders()
        }
        older_folders = (
            version.folder
            for version in self._written_versions()
            if version.number < latest_number
        )
        return [
            folder
            for folder in older_folders
            if folder.removeprefix(f"{self.path}/") not in live_names
        ]

    def has_applied(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(
            version.label == label and self._is_committed(version)
            for version in self._written_versions()
        )

    def stage(self, df: DataFrame, label: str | None = None) -> str:
        """Write `df` as the next version, not yet visible to readers, and return its folder."""
        next_number = (
            max((version.number for version in self._written_versions()), default=0) + 1
        )
        version_name = f"{next_number:08d}-{label}" if label else f"{next_number:08d}"
        if not _VERSION_NAME_PATTERN.fullmatch(version_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', not {label!r}."
            )
        folder = f"{self.path}/{version_name}"
        writer = (
            self._as_stored(df).write.format(self.file_format).options(**self.options)
        )
        writer.partitionBy(*self.partition_by).save(folder)
        return folder

    def commit(self, folder: str) -> None:
        """Make a staged version visible to readers."""
        SharedPath(self.spark, f"{folder}/{COMMIT_MARKER}").create_empty_file()
        _log.info("Committed %s", folder)

    def read_folders(self, *folders: str) -> DataFrame:
        """Read the given table folders, whether or not they are committed."""
        if not folders:
            return create_empty_dataframe(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(self.schema)
        )
        return reader.load(list(folders)).select(self.columns)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _written_versions(self) -> Iterator[Version]:
        for name in reversed(SharedPath(self.spark, self.path).entries()):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                yield Version(
                    f"{self.path}/{name}", int(match["number"]), match["label"]
                )

    def _is_committed(self, version: Version) -> bool:
        return SharedPath(self.spark, f"{version.folder}/{COMMIT_MARKER}").exists()


class SnapshotTable(Table):
    """A table that is fully replaced on each write. Reads return the latest committed version."""

    def current_folder(self) -> str | None:
        return next((version.folder for version in self.versions()), None)

    def live_folders(self) -> list[str]:
        folder = self.current_folder()
        return [folder] if folder else []

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's rows with `df`, which may be derived from the current rows."""
        self.commit(self.stage(df, label))


class AppendTable(Table):
    """A table that is appended to in labelled batches. Reusing a label replaces the earlier batch."""

    def portions(self) -> dict[str, str]:
        """Map each batch label to its latest committed folder."""
        return {
            version.label: version.folder for version in reversed(list(self.versions()))
        }

    def live_folders(self) -> list[str]:
        return list(self.portions().values())

    def append(self, df: DataFrame, label: str) -> None:
        self.commit(self.stage(df, label))


@dataclass(frozen=True, kw_only=True)
class UpsertTable(Table):
    """A merge-on-read table. Reads merge the live versions with `fold`, which must be order-independent.

    Write cost scales with the size of the changes. Once there are `most_parts` live versions, a write also compacts
    the newest ones, stopping at the first that is much larger, so each row is rewritten only O(log n) times.
    """

    fold: Callable[[DataFrame], DataFrame]
    most_parts: int = 8
    _own_folders: set[str] = field(default_factory=set, init=False)

    def live_folders(self) -> list[str]:
        return [folder for folder, _ in self._parts()]

    def read(self) -> DataFrame:
        folders = self.live_folders()
        df = self.read_folders(*folders)
        return self.fold(df).select(self.columns) if len(folders) > 1 else df

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Commit a batch of changes, compacting if needed. Rows within `changes` must already be merged."""
        parts = self._parts()
        parts_to_compact = (
            self._small_parts(parts) if len(parts) >= self.most_parts else []
        )
        if parts_to_compact:
            self.prune()
            changes = self.fold(
                self.read_folders(*dict(parts_to_compact)).union(
                    self._as_stored(changes)
                )
            )
        folder = self.stage(changes, label)
        self._own_folders.add(folder)
        if parts_to_compact:
            SharedPath(
                self.spark, f"{folder}/{_SINCE_MARKER}{parts_to_compact[-1][1]}"
            ).create_empty_file()
        self.commit(folder)

    def prune(self) -> None:
        """Delete the superseded versions written by this instance.

        Compaction prunes before it writes, so readers have until the next compaction to finish with a version.
        """
        for folder in self._own_folders.intersection(self.superseded()):
            SharedPath(self.spark, folder).remove()
            self._own_folders.remove(folder)

    def _parts(self) -> list[tuple[str, int]]:
        """Return the live folders, newest first, each paired with the oldest version number it covers."""
        parts = []
        for version in self._written_versions():
            if not parts or version.number < parts[-1][1]:
                entries = SharedPath(self.spark, version.folder).entries()
                start_numbers = (
                    int(name.removeprefix(_SINCE_MARKER))
                    for name in entries
                    if name.startswith(_SINCE_MARKER)
                )
                if COMMIT_MARKER in entries:
                    parts.append((version.folder, next(start_numbers, version.number)))
        return parts

    def _small_parts(self, parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
        """Select parts to compact: the newest two, then older ones until one exceeds twice the total selected size."""
        sizes = [SharedPath(self.spark, folder).size() for folder, _ in parts]
        return parts[
            : next(
                (i for i in range(2, len(parts)) if sizes[i] > 2 * sum(sizes[:i])),
                len(parts),
            )
        ]


@dataclass(frozen=True)
class PeriodTable(Table):
    """A table partitioned by period (`year` and `quarter`). Each period is read from the latest version that has it."""

    partition_by: Sequence[str] = ("period",)

    def period_folders(self, periods: Set[str] | None = None) -> dict[str, str]:
        """Map each of `periods` (default: all) to its current folder, skipping older versions once all are found."""
        folders = {}
        for version in self.versions():
            for name in SharedPath(self.spark, version.folder).entries():
                column, _, period = name.partition("=")
                if column == "period" and (periods is None or period in periods):
                    folders.setdefault(period, f"{version.folder}/{name}")
            if folders.keys() == periods:
                break
        return folders

    def live_folders(self) -> list[str]:
        return list(self.period_folders().values())

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Atomically rewrite the partitions that have incoming rows as `merge_fn(existing_df, incoming_df)`.

        Other partitions are neither read nor written.
        """
        if not any(self.versions()):
            self.commit(self.stage(merge_fn(self.read_folders(), incoming_df), label))
            return
        with materialized(incoming_df) as df:
            affected_periods = {
                period
                for (period,) in df.select(period_partition("year", "quarter"))
                .distinct()
                .collect()
            }
            existing_df = self.read_folders(
                *self.period_folders(affected_periods).values()
            )
            self.commit(self.stage(merge_fn(existing_df, df), label))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return rebalance_for_write(
            super()
            ._as_stored(df)
            .withColumn("period", period_partition("year", "quarter")),
            "period",
        )
