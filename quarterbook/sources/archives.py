"""Extract downloaded ZIP archives into a file tree on the executors, one archive per row."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from quarterbook.core.tasks import flat_map_rows
from quarterbook.sources.file_tree import FileTree
from quarterbook.sources.tree_access import TreeAccess

HTTP_OK = 200

# Exceptions raised by `zipfile` and its codecs for corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _CorruptArchiveError(Exception):
    """Raised for an unreadable archive, as distinct from a failure of the destination storage."""


class _MemberContent(NamedTuple):
    size_bytes: int
    sha256: str
    location: str | None


def unpack_archives(downloads: DataFrame, tree: FileTree) -> DataFrame:
    """Extract each download (`url`, `http_status`, `payload`) into its `folder` in the tree.

    Extraction is lazy: files are written when the result is evaluated. Returns one row per member, with outcome
    'ok' or 'unsafe', or a single row with member '' for a 'failed' or 'corrupt' archive. Only 'ok' members are added
    to the tree, however unusual their names, and only after the whole archive passes checksum verification. Task
    retries are idempotent. A download with an `edition` stages that version of its folder without publishing it.
    """
    return _open_archives(downloads, tree.access())


def inspect_archives(downloads: DataFrame) -> DataFrame:
    """Return the result of `unpack_archives` as a dry run, without writing any files."""
    return _open_archives(downloads, None)


def _open_archives(downloads: DataFrame, access: TreeAccess | None) -> DataFrame:
    payload = when(col("http_status") == HTTP_OK, col("payload")).alias("payload")
    edition = (
        col("edition")
        if "edition" in downloads.columns
        else lit(None).cast("string").alias("edition")
    )
    schema = (
        "url string, folder string, edition string, member string, outcome string, "
        "size_bytes bigint, sha256 string, location string"
    )
    return flat_map_rows(
        downloads.select("url", "folder", edition, payload),
        partial(_unpack_archive, access),
        schema,
    )


def _unpack_archive(
    access: TreeAccess | None,
    url: str,
    folder: str,
    edition: str | None,
    payload: bytes | None,
) -> list[tuple]:
    def build_row(
        member: str, outcome: str, content: _MemberContent | None = None
    ) -> tuple:
        return url, folder, edition, member, outcome, *(content or (None, None, None))

    if payload is None:
        return [build_row("", "failed")]
    try:
        safe_members, unsafe_names = _extract_members(payload, access)
    except _CorruptArchiveError:
        return [build_row("", "corrupt")]
    if access and safe_members:
        with (
            nullcontext(access.new_edition(folder, edition))
            if edition
            else access.filling(folder)
        ) as base_location:
            for name, content in safe_members.items():
                safe_members[name] = content._replace(
                    location=access.place(content.location, name, base_location)
                )
    return [
        build_row(name, "ok", content) for name, content in safe_members.items()
    ] + [build_row(name, "unsafe") for name in unsafe_names]


def _extract_members(
    payload: bytes, access: TreeAccess | None
) -> tuple[dict[str, _MemberContent], set[str]]:
    """Decompress each entry once. Return the safe members, staged as temporary files, and the unsafe names."""
    with _wrap_corruption_errors():
        archive = zipfile.ZipFile(io.BytesIO(payload))
    files_by_name = {
        entry.filename: entry
        for entry in archive.infolist()
        if not entry.filename.endswith("/")
    }
    unsafe_names = {
        name
        for name in files_by_name
        if name.startswith("/") or ".." in name.split("/")
    }
    safe_members = {}
    try:
        for entry in archive.infolist():
            if (
                files_by_name.get(entry.filename) is entry
                and entry.filename not in unsafe_names
            ):
                safe_members[entry.filename] = _read_member(archive, entry, access)
            else:
                _read_member(archive, entry, None)
    except _CorruptArchiveError:
        for content in safe_members.values() if access else ():
            access.discard(content.location)
        raise
    return safe_members, unsafe_names


def _read_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, access: TreeAccess | None
) -> _MemberContent:
    """Stream a member to verify its checksum, writing it to a temporary file if `access` is provided."""
    digest, size_bytes = hashlib.sha256(), 0

    def read_chunks() -> Iterator[bytes]:
        nonlocal size_bytes
        with _wrap_corruption_errors(), archive.open(entry) as member_file:
            while chunk := member_file.read(1 << 20):
                digest.update(chunk)
                size_bytes += len(chunk)
                yield chunk

    stream = read_chunks()
    temp_location = access.draft(stream) if access else None
    for _ in stream:
        pass
    return _MemberContent(size_bytes, digest.hexdigest(), temp_location)


@contextmanager
def _wrap_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise _CorruptArchiveError from error
