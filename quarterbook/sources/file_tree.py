"""A directory tree of raw files in shared storage, such as the landing zone.

All listing, reading and writing runs on the executors. Spark's `binaryFile` source is unsuitable here: it holds the
entire listing in one process, and it skips empty files and names that start with '_' or '.'.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quarterbook.core.storage import SharedPath, create_empty_dataframe
from quarterbook.core.tasks import flat_map_rows
from quarterbook.core.tuning import repartition_across_cores
from quarterbook.sources.tree_access import Entry, TreeAccess

_LISTING_SCHEMA = "source_file string, location string, size_bytes bigint, modified_ns bigint, replaced boolean"

# Repartition the listing across all cores at each level down to this depth; below it, each task walks its own subtrees.
_SHARED_LEVELS = 3


class FileTree:
    """DataFrame interface to a directory tree, with each file's relative path in `source_file`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def access(self) -> TreeAccess:
        return TreeAccess(SharedPath(self.spark, self.path).uri)

    def exists(self) -> bool:
        return SharedPath(self.spark, self.path).exists()

    def entries(self) -> DataFrame:
        """Return an `Entry` row for every file and empty folder in the tree, including superseded ones."""
        if not self.exists():
            return create_empty_dataframe(self.spark, _LISTING_SCHEMA)
        access = self.access()
        root_df = self.spark.range(0, 1, 1, 1).selectExpr(
            "''", "''", "bigint(NULL)", "bigint(NULL)", "false"
        )
        entries_df = root_df.toDF(*Entry._fields)
        for _ in range(_SHARED_LEVELS):
            entries_df = repartition_across_cores(
                flat_map_rows(
                    entries_df, partial(_expand_folder, access), _LISTING_SCHEMA
                ),
                "source_file",
            )
        return flat_map_rows(entries_df, partial(_walk, access), _LISTING_SCHEMA)

    def files(self) -> DataFrame:
        """Return an `Entry` row for every current file in the tree."""
        return filter_current_files(self.entries())

    def checksums(self, files: DataFrame | None = None) -> DataFrame:
        """Return `source_file`, `size_bytes` and `sha256` for the given files, or for all current files by default."""
        listing_df = (self.files() if files is None else files).select(
            "source_file", "location", "size_bytes"
        )
        schema = "source_file string, size_bytes bigint, sha256 string"
        return flat_map_rows(
            repartition_across_cores(listing_df, "source_file"),
            partial(_compute_checksum, self.access()),
            schema,
        )

    def write(self, files: DataFrame) -> int:
        """Write each `payload` to its `source_file`, or overwrite its `location` if set. Return the file count.

        A path ending in '/' creates a folder, and a null payload creates an empty file.
        """
        location = (
            col("location") if "location" in files.columns else lit(None).cast("string")
        )
        payload = coalesce("payload", lit(b""))
        files = files.select(
            "source_file", location.alias("location"), payload.alias("payload")
        )
        return flat_map_rows(
            files, partial(_write_file, self.access()), "source_file string"
        ).count()

    def switch_editions(self, editions: DataFrame) -> None:
        """Replace the contents of each `folder` with the staged version named by `edition`."""
        flat_map_rows(
            editions.select("folder", "edition"),
            partial(_switch_folder_version, self.access()),
            "folder string",
        ).count()


def filter_current_files(entries: DataFrame) -> DataFrame:
    """Filter a tree's `entries` to current files, excluding folders and superseded files."""
    return entries.where("size_bytes IS NOT NULL AND NOT replaced")


def _expand_folder(access: TreeAccess, **row: str | int | None) -> list[Entry]:
    entry = Entry(**row)
    return (entry.size_bytes is None and access.children(entry)) or [entry]


def _walk(access: TreeAccess, **row: str | int | None) -> Iterator[Entry]:
    stack = [Entry(**row)]
    while stack:
        entry = stack.pop()
        if entry.size_bytes is None and (children := access.children(entry)):
            stack += children
        else:
            yield entry


def _compute_checksum(
    access: TreeAccess, source_file: str, location: str, size_bytes: int
) -> Iterator[tuple[str, int, str]]:
    with access.open(location) as file:
        yield source_file, size_bytes, hashlib.file_digest(file, "sha256").hexdigest()


def _write_file(
    access: TreeAccess, source_file: str, location: str | None, payload: bytes
) -> Iterator[tuple[str]]:
    if source_file.endswith("/"):
        access.create_folder(source_file)
        return
    if location:
        access.move(access.draft([payload]), location)
    else:
        access.place(access.draft([payload]), source_file)
    yield (source_file,)


def _switch_folder_version(
    access: TreeAccess, folder: str, edition: str
) -> Iterator[tuple[str]]:
    access.switch_edition(folder, edition)
    yield (folder,)
