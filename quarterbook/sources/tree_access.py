"""File-level operations that tasks perform on a directory tree in shared storage.

Each file has a logical *path*, which can be any string, and a physical *location* relative to the tree's root. For
folders, both end in '/'. The two are identical wherever the file system allows. An unusable name (too long, '..',
or a file name that collides with a folder) is stored under a hashed *alias*, with the original name in a sidecar
file. As a result, no path can escape the tree, shadow another path or cause a write to fail.

Committed files are never deleted. A folder is replaced by pointing it to a new version, identified by `edition`.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from pyarrow import fs

# This prefix is reserved for internal files. Incoming files whose names start with it are also aliased.
RESERVED_PREFIX = ".quarterbook-5f1c9e27-"
_ALIAS = f"{RESERVED_PREFIX}alias-"
_NOTE = f"{RESERVED_PREFIX}name-"
_STARTED, _FINISHED, _EDITION, _DRAFTS = (
    RESERVED_PREFIX + name for name in ("started", "finished", "edition", "drafts/")
)

_MAX_NAME_BYTES = 255
# After this many bytes of folders, the rest of a path is treated as one name, keeping locations short at any depth.
_NESTED_BYTES = 400
# Bound the cache, since a task may visit any number of folders. Evicted folders are looked up again.
_FOLDER_CACHE_SIZE = 2_000


class Entry(NamedTuple):
    """A directory listing row. Folders have no size, and some file systems do not report a modification time."""

    source_file: str
    location: str
    size_bytes: int | None
    modified_ns: int | None
    replaced: bool


class TreeAccess:
    """File system client for a tree. Writes are atomic and safe to repeat when a task is retried."""

    def __init__(self, uri: str):
        self._files, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        self._root = root.rstrip("/") + "/"
        self._entered = {}
        self._has_drafts_folder = False

    def open(self, location: str) -> BinaryIO:
        return self._files.open_input_file(self._root + location)

    def children(self, folder: Entry) -> list[Entry]:
        """List the folder's direct children, marking those superseded by its current version as `replaced`."""
        selector = fs.FileSelector(self._root + folder.location, allow_not_found=True)
        info_by_name = {
            info.base_name: info for info in self._files.get_file_info(selector)
        }
        current_entries = []
        if _EDITION in info_by_name:
            current_entries = self.children(
                folder._replace(location=self._present_edition(folder.location))
            )
            folder = folder._replace(replaced=True)
        if _STARTED in info_by_name and _FINISHED not in info_by_name:
            return current_entries
        data_infos = (
            info
            for name, info in info_by_name.items()
            if name.startswith(_ALIAS) or not name.startswith(RESERVED_PREFIX)
        )
        return current_entries + [self._describe(folder, info) for info in data_infos]

    def draft(self, chunks: Iterable[bytes]) -> str:
        """Write the bytes to a hidden temporary file and return its location, for `place`, `move` or `discard`."""
        location = _DRAFTS + uuid.uuid4().hex
        if not self._has_drafts_folder:
            self._make_folder(_DRAFTS)
            self._has_drafts_folder = True
        sink = self._files.open_output_stream(self._root + location, compression=None)
        try:
            with sink:
                for chunk in chunks:
                    sink.write(chunk)
        except Exception:
            self.discard(location)
            raise
        return location

    def discard(self, temp_location: str) -> None:
        self._files.delete_file(self._root + temp_location)

    def move(self, temp_location: str, location: str) -> None:
        self._files.move(self._root + temp_location, self._root + location)

    def place(self, temp_location: str, path: str, base_location: str = "") -> str:
        """Commit a temporary file to `path`, relative to `base_location`, and return its final location."""
        *folders, name = _split_path(path)
        return self._claim(
            self._enter(base_location, folders),
            name,
            lambda location: self.move(temp_location, location),
        )

    def create_folder(self, path: str) -> str:
        """Create the folder if it does not exist, and return its location."""
        *folders, name = _split_path(path)
        return self._claim(self._enter("", folders), name, self._make_folder)

    @contextmanager
    def filling(self, path: str) -> Iterator[str]:
        """Yield the folder's location, hiding its contents from listings unless and until the block succeeds.

        Marker files are only ever added, so retried and duplicate tasks cannot undo each other's work,
        and no folder rename is needed on object stores.
        """
        location = self.create_folder(path)
        self._files.open_output_stream(self._root + location + _STARTED).close()
        yield location
        self._files.open_output_stream(self._root + location + _FINISHED).close()

    def new_edition(self, path: str, edition: str) -> str:
        """Create and return the staging location for a folder version. It stays hidden until `switch_edition`."""
        location = f"{self.create_folder(path)}{_EDITION}-{edition}/"
        self._make_folder(location)
        return location

    def switch_edition(self, path: str, edition: str) -> None:
        """Atomically replace the folder's contents with a staged version."""
        self._write_note(self.create_folder(path) + _EDITION, edition)

    def _enter(self, location: str, folders: list[str]) -> str:
        """Resolve the location of the last folder's contents. Recent folders are cached to avoid storage calls."""
        for name in folders:
            if (location, name) not in self._entered:
                if len(self._entered) >= _FOLDER_CACHE_SIZE:
                    self._entered.clear()
                child_location = self._claim(location, name, self._make_folder)
                is_replaced = self._kind(child_location + _EDITION) == fs.FileType.File
                self._entered[location, name] = (
                    self._present_edition(child_location)
                    if is_replaced
                    else child_location
                )
            location = self._entered[location, name]
        return location

    def _claim(self, parent: str, name: str, create: Callable[[str], None]) -> str:
        """Create a file or folder under its own name, falling back to an alias. Only storage errors propagate."""
        is_folder = name.endswith("/")
        conflicting_type = fs.FileType.File if is_folder else fs.FileType.Directory
        if (
            _is_plain_name(name.removesuffix("/"))
            and self._kind(parent + name) != conflicting_type
        ):
            try:
                create(parent + name)
                return parent + name
            except OSError:
                # A concurrent task may have created a conflicting entry since the check above.
                if self._kind(parent + name) != conflicting_type:
                    raise
        digest = hashlib.sha256(name.encode()).hexdigest()[:32]
        self._write_note(parent + _NOTE + digest, name)
        location = parent + _ALIAS + digest + "/" * is_folder
        create(location)
        return location

    def _describe(self, folder: Entry, info: fs.FileInfo) -> Entry:
        stored_name = name = info.base_name + ("" if info.is_file else "/")
        if stored_name.startswith(_ALIAS):
            name = self._read_note(
                folder.location + info.base_name.replace(_ALIAS, _NOTE)
            )
        return Entry(
            folder.source_file + name,
            folder.location + stored_name,
            info.size,
            info.mtime_ns,
            folder.replaced,
        )

    def _present_edition(self, location: str) -> str:
        return f"{location}{_EDITION}-{self._read_note(location + _EDITION)}/"

    def _make_folder(self, location: str) -> None:
        self._files.create_dir(self._root + location)

    def _write_note(self, location: str, text: str) -> None:
        self.move(self.draft([text.encode()]), location)

    def _read_note(self, location: str) -> str:
        with self.open(location) as file:
            return file.read().decode()

    def _kind(self, location: str) -> fs.FileType:
        return self._files.get_file_info(self._root + location.removesuffix("/")).type


def _split_path(path: str) -> list[str]:
    """Split a path into segments, keeping the trailing '/' on folder names."""
    max_splits = path.encode()[:_NESTED_BYTES].count(b"/")
    *folders, remainder = path.split("/", max_splits)
    segments = [f"{folder}/" for folder in folders]
    return [*segments, remainder] if remainder or not segments else segments


def _is_plain_name(name: str) -> bool:
    is_special = (
        name in ("", ".", "..")
        or name.startswith(RESERVED_PREFIX)
        or "/" in name
        or "\0" in name
    )
    return not is_special and len(name.encode()) <= _MAX_NAME_BYTES
