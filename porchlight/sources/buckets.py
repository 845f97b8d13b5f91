"""Single-object calls that tasks make against a store of buckets.

A store is named by its root: ``s3://`` or ``gs://`` for a cloud's own buckets, or the address of a
folder whose subfolders act as buckets. An object's *address* is ``bucket/key``.
"""

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

# Looked up by name when needed, since not every build of PyArrow has both.
_CLOUD_FILESYSTEMS = {"s3://": "S3FileSystem", "gs://": "GcsFileSystem"}


class ListingEntry(NamedTuple):
    """An object with its address as ``path``, or a folder, which has no size."""

    path: str
    size_bytes: int | None = None
    last_modified: datetime | None = None


def split_location(location: str) -> tuple[str, str]:
    """The root of the store that holds a fully qualified location, and its address there."""
    scheme, _, rest = location.replace("s3a://", "s3://", 1).partition(":")
    if f"{scheme}://" in _CLOUD_FILESYSTEMS:
        return f"{scheme}://", rest.removeprefix("//")
    host, _, address = rest.removeprefix("//").partition("/")
    return f"{scheme}://{host}/", address


def split_location_at_parent(location: str) -> tuple[str, str]:
    """Like ``split_location``, but a file system's store begins at the parent folder, where it can keep its books."""
    root, address = split_location(location)
    return (
        (root, address)
        if root in _CLOUD_FILESYSTEMS
        else tuple(location.rsplit("/", 1))
    )


def open_store(root: str) -> "Store":
    """Connect to the store at ``root``."""
    root = root.replace("s3a://", "s3://", 1)
    if root in _CLOUD_FILESYSTEMS:
        return _create_cloud_store(getattr(fs, _CLOUD_FILESYSTEMS[root])(), "")
    if urlsplit(root).scheme in ("", "file"):
        return MountedStore(root.removeprefix("file:").removeprefix("//"))
    files, base = fs.FileSystem.from_uri(root)
    if files.type_name in ("s3", "gcs"):
        return _create_cloud_store(files, base)
    return FileSystemStore(fs.SubTreeFileSystem(base, files))


def _create_cloud_store(files: fs.FileSystem, base: str) -> "Store":
    inside = fs.SubTreeFileSystem(base, files) if base else files
    return (
        PaginatedS3Store(inside, base)
        if files.type_name == "s3" and find_spec("boto3")
        else Store(inside)
    )


class Store:
    """A cloud object store: keys are flat and content types are kept natively."""

    def __init__(self, files: fs.FileSystem):
        self._files = files

    def size(self, address: str) -> int | None:
        """The object's size, or None if it does not exist. Any other trouble raises."""
        info = self._files.get_file_info(self._path(address))
        return info.size if info.is_file else None

    def read(self, address: str) -> pa.NativeFile:
        """A stream of the object's bytes."""
        return self._files.open_input_stream(self._path(address), compression=None)

    def content_type(self, address: str) -> str | None:
        """The content type stored with the object."""
        with self.read(address) as stream:
            return stream.metadata().get("Content-Type", b"").decode() or None

    def write(self, address: str, content_type: str | None) -> pa.NativeFile:
        """A stream that becomes the object when it is closed."""
        metadata = {"Content-Type": content_type} if content_type else None
        return self._files.open_output_stream(
            address, compression=None, metadata=metadata
        )

    def copy(self, source: str, target: str) -> None:
        """Copy an object and its content type within the store."""
        self._files.copy_file(source, target)

    def folders_to_search(self, folder: str) -> list[str]:
        """The folders that together hold every object whose address lies under ``folder``."""
        return [folder]

    def children(self, folder: str) -> Iterator[ListingEntry]:
        """The objects and folders directly in the folder."""
        if self._files.get_file_info(folder).type == fs.FileType.Directory:
            for info in self._files.get_file_info(fs.FileSelector(folder)):
                yield (
                    ListingEntry(self._address(info.path), info.size, info.mtime)
                    if info.is_file
                    else ListingEntry(info.path)
                )

    def _path(self, address: str) -> str:
        return address

    def _address(self, path: str) -> str:
        return path


class PaginatedS3Store(Store):
    """A store under ``base`` in S3 that is listed page by page through boto3. Arrow would hold a whole folder."""

    def __init__(self, files: fs.FileSystem, base: str):
        super().__init__(files)
        self._base = base.strip("/")

    @cached_property
    def _paginator(self) -> Any:
        return import_module("boto3").client("s3").get_paginator("list_objects_v2")

    def children(self, folder: str) -> Iterator[ListingEntry]:
        if self._files.get_file_info(folder).type != fs.FileType.Directory:
            return
        bucket, _, prefix = f"{self._base}/{folder}/".lstrip("/").partition("/")
        for page in self._paginator.paginate(
            Bucket=bucket, Prefix=prefix, Delimiter="/"
        ):
            # An empty name is the folder's own marker, or comes from a doubled slash.
            for inner in page.get("CommonPrefixes", ()):
                if name := inner["Prefix"].removeprefix(prefix).rstrip("/"):
                    yield ListingEntry(f"{folder}/{name}")
            for found in page.get("Contents", ()):
                if name := found["Key"].removeprefix(prefix):
                    yield ListingEntry(
                        f"{folder}/{name}", found["Size"], found["LastModified"]
                    )


class FileSystemStore(Store):
    """A store on a file system, where an object is the file ``<root>/<bucket>/<key>``.

    A bookkeeping folder holds content types, unfinished writes and the *misfits*: objects whose key
    cannot be a file name there, because it is too long or is also needed as a folder.
    """

    BOOKKEEPING = ".porchlight"
    _DRAFTS = f"{BOOKKEEPING}/drafts"
    _MISFITS = f"{BOOKKEEPING}/misfits"
    _MAX_NAME_BYTES = 255

    def content_type(self, address: str) -> str | None:
        try:
            with self._files.open_input_stream(self._type_path(address)) as stream:
                return stream.read().decode() or None
        except FileNotFoundError:
            return None

    @contextmanager
    def write(self, address: str, content_type: str | None) -> Iterator[pa.NativeFile]:
        draft = self._new_draft()
        with self._files.open_output_stream(draft) as stream:
            yield stream
        self._publish(draft, address, content_type)

    def copy(self, source: str, target: str) -> None:
        draft = self._new_draft()
        self._files.copy_file(self._path(source), draft)
        self._publish(draft, target, self.content_type(source))

    def folders_to_search(self, folder: str) -> list[str]:
        return [folder, self._MISFITS] if self._is_nameable(folder) else [self._MISFITS]

    def _new_draft(self) -> str:
        """Files are written under a draft name, so that a lost task leaves no partial object."""
        self._files.create_dir(self._DRAFTS)
        return f"{self._DRAFTS}/{uuid.uuid4().hex}"

    def _publish(self, draft: str, address: str, content_type: str | None) -> None:
        if (content_type or None) != self.content_type(address):
            type_draft = self._new_draft()
            with self._files.open_output_stream(type_draft) as stream:
                stream.write((content_type or "").encode())
            self._rename(type_draft, self._type_path(address))
        path = self._path(address)
        try:
            self._rename(draft, path)
        except OSError:
            # Another task may just have taken this name for a folder, or one of its folders' for a file.
            if self._path(address) == path:
                raise
            self._rename(draft, self._path(address))

    def _rename(self, draft: str, path: str) -> None:
        self._files.create_dir(path.rpartition("/")[0])
        self._files.move(draft, path)

    def _type_path(self, address: str) -> str:
        digest = hashlib.sha256(address.encode()).hexdigest()
        return f"{self.BOOKKEEPING}/types/{digest[:3]}/{digest}"

    def _is_nameable(self, address: str) -> bool:
        names = address.split("/")
        short = all(len(name.encode()) <= self._MAX_NAME_BYTES for name in names)
        # A colon in the first name would be taken for the end of a URI scheme.
        return (
            short
            and "\0" not in address
            and ":" not in names[0]
            and names[0] != self.BOOKKEEPING
        )

    def _path(self, address: str) -> str:
        if self._is_nameable(address):
            path = address
            while (
                path
                and (found := self._files.get_file_info(path).type)
                == fs.FileType.NotFound
            ):
                path = path.rpartition("/")[0]
            if not path or found == (
                fs.FileType.File if path == address else fs.FileType.Directory
            ):
                return address
        return f"{self._MISFITS}/{address.encode().hex('/', -100)}.object"

    def _address(self, path: str) -> str:
        if not path.startswith(self._MISFITS):
            return path
        return bytes.fromhex(
            path.removeprefix(self._MISFITS).removesuffix(".object").replace("/", "")
        ).decode()


class MountedStore(FileSystemStore):
    """A folder store on a mounted file system, whose listings are streamed rather than held in memory."""

    def __init__(self, base: str):
        self._base = os.path.abspath(base)
        super().__init__(fs.SubTreeFileSystem(self._base, fs.LocalFileSystem()))

    def children(self, folder: str) -> Iterator[ListingEntry]:
        if self._files.get_file_info(folder).type != fs.FileType.Directory:
            return
        with os.scandir(os.path.join(self._base, folder)) as entries:
            for entry in entries:
                path = f"{folder}/{entry.name}"
                if entry.is_dir():
                    yield ListingEntry(path)
                else:
                    status = entry.stat()
                    yield ListingEntry(
                        self._address(path),
                        status.st_size,
                        datetime.fromtimestamp(status.st_mtime, UTC),
                    )
