"""Executor-side file access for folders on shared storage and the publisher's FTP server."""

from __future__ import annotations

import ftplib
import posixpath
import ssl
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs

from molharbor.session import register_pickle_by_value

BLOCK_BYTES = 1 << 20
FTP_CONNECTIONS = 8
FTP_TIMEOUT_SECONDS = 120
PARTIAL_SUFFIX = ".partial"

# FTP reply codes for a missing path and for an unsupported command.
_NOT_FOUND_CODES = ("450", "550")
_NOT_SUPPORTED_CODES = ("500", "502")

register_pickle_by_value(__name__)


class Entry(NamedTuple):
    """A file or folder, identified by its path relative to the tree root."""

    path: str
    is_folder: bool
    modified: datetime | None


@dataclass(frozen=True)
class Location:
    """The address and credentials of a file tree.

    ``ftp://`` and ``ftps://`` addresses log in with ``user`` and ``password``. Any other address
    is a folder, such as ``s3a://bucket/feed`` or ``/mnt/feed``, that executors access with their
    own credentials. ``ftp_client`` overrides the default client factory, for example to use a
    proxy. ``connections`` limits the number of concurrent connections.
    """

    address: str
    user: str = ""
    password: str = field(default="", repr=False)
    ftp_client: Callable[[], ftplib.FTP] | None = None
    connections: int | None = None

    @property
    def is_ftp(self) -> bool:
        return self.address.startswith(("ftp://", "ftps://"))

    def task_limit(self, cores: int) -> int:
        """Return the maximum number of concurrent tasks. Defaults to ``cores``, capped for FTP."""
        return self.connections or (
            min(FTP_CONNECTIONS, cores) if self.is_ftp else cores
        )

    @contextmanager
    def connect(self) -> Iterator[FolderTree | FtpTree]:
        if not self.is_ftp:
            yield FolderTree(self.address)
            return
        url = urlsplit(self.address)
        use_tls = url.scheme == "ftps"
        client = self._new_client(use_tls)
        try:
            client.connect(
                url.hostname, url.port or ftplib.FTP_PORT, FTP_TIMEOUT_SECONDS
            )
            client.login(self.user, self.password)
            if use_tls:
                client.prot_p()
            yield FtpTree(client, unquote(url.path.strip("/")))
        finally:
            client.close()

    def _new_client(self, use_tls: bool) -> ftplib.FTP:
        if self.ftp_client:
            return self.ftp_client()
        return (
            ftplib.FTP_TLS(context=ssl.create_default_context())
            if use_tls
            else ftplib.FTP()
        )


def is_inside_tree(path: str) -> bool:
    """Return whether a listing or manifest path is a safe, normalized path under the root."""
    has_control_character = any(character in path for character in "\0\r\n")
    return not has_control_character and not {"", ".", ".."} & set(path.split("/"))


class FolderTree:
    """A folder on a local, Hadoop or object-store file system."""

    def __init__(self, address: str) -> None:
        scheme, separator, rest = address.partition("://")
        if separator and scheme != "file":
            authority, _, path = rest.partition("/")
            scheme = {"s3a": "s3"}.get(scheme, scheme)
            self._files, root = fs.FileSystem.from_uri(
                f"{scheme}://{authority}/{quote(path)}"
            )
        else:
            self._files = fs.LocalFileSystem()
            root = rest if separator else address.removeprefix("file:")
        self._root = root.rstrip("/")

    def entries(self, folder: str) -> list[Entry]:
        """List a folder's direct children, or return an empty list if it does not exist."""
        selector = fs.FileSelector(self._full(folder), allow_not_found=True)
        return [
            Entry(posixpath.join(folder, info.base_name), not info.is_file, info.mtime)
            for info in self._files.get_file_info(selector)
            if not _is_temp_or_checksum_file(info.base_name)
        ]

    def find_file(self, path: str) -> Entry | None:
        info = self._files.get_file_info(self._full(path))
        return Entry(path, False, info.mtime) if info.is_file else None

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self._files.get_file_info(self._full(path)).size

    def blocks(self, path: str, block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
        """Yield a file's raw bytes in blocks. Raises ``FileNotFoundError`` if it is missing."""
        with self._files.open_input_stream(
            self._full(path), compression=None
        ) as stream:
            while block := stream.read(block_bytes):
                yield block

    def tail(self, path: str, num_bytes: int) -> bytes:
        """Return the last ``num_bytes`` bytes of a file."""
        with self._files.open_input_file(self._full(path)) as file:
            return file.read_at(num_bytes, max(0, file.size() - num_bytes))

    def download(self, path: str, write: Callable[[bytes], object]) -> None:
        for block in self.blocks(path):
            write(block)

    @contextmanager
    def create(self, path: str) -> Iterator[Callable[[bytes], object]]:
        """Write to a temporary file and move it to ``path`` if the context exits successfully."""
        folder = posixpath.dirname(self._full(path))
        temp_path = f"{folder}/.{uuid.uuid4().hex}{PARTIAL_SUFFIX}"
        self._files.create_dir(folder)
        stream = self._files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream.write
        except BaseException:
            self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, self._full(path))

    def _full(self, path: str) -> str:
        if path and not is_inside_tree(path):
            raise ValueError(f"{path!r} does not lie inside {self._root}.")
        return f"{self._root}/{path}"


class FtpTree:
    """A folder on an FTP server, relative to the login directory."""

    def __init__(self, client: ftplib.FTP, root: str) -> None:
        self._client = client
        self._root = root

    def entries(self, folder: str) -> list[Entry]:
        """List a folder's direct children, or return an empty list if it does not exist."""
        try:
            with _translate_ftp_errors(folder):
                return self._described_entries(folder)
        except FileNotFoundError:
            return []

    def find_file(self, path: str) -> Entry | None:
        if self.size(path) is None:
            return None
        reply = self._client.voidcmd(f"MDTM {self._full(path)}")
        return Entry(path, False, _parse_ftp_timestamp(reply.split()[-1]))

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        try:
            with _translate_ftp_errors(path):
                self._client.voidcmd("TYPE I")
                return self._client.size(self._full(path))
        except FileNotFoundError:
            return None

    def download(self, path: str, write: Callable[[bytes], object]) -> None:
        with _translate_ftp_errors(path):
            self._client.retrbinary(f"RETR {self._full(path)}", write, BLOCK_BYTES)

    def _described_entries(self, folder: str) -> list[Entry]:
        try:
            listing = list(self._client.mlsd(self._full(folder)))
        except ftplib.error_perm as error:
            if not str(error).startswith(_NOT_SUPPORTED_CODES):
                raise
            # Servers without MLSD only return names. Treat entries with no size as folders.
            names = map(posixpath.basename, self._client.nlst(self._full(folder)))
            paths = [
                posixpath.join(folder, name) for name in names if is_inside_tree(name)
            ]
            return [self.find_file(path) or Entry(path, True, None) for path in paths]
        return [
            Entry(
                posixpath.join(folder, name),
                entry_type == "dir",
                _parse_ftp_timestamp(facts.get("modify")),
            )
            for name, facts in listing
            if (entry_type := facts["type"].lower()) in ("dir", "file")
            and is_inside_tree(name)
        ]

    def _full(self, path: str) -> str:
        return posixpath.join(self._root, path)


@contextmanager
def _translate_ftp_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (ftplib.error_perm, ftplib.error_temp) as error:
        if str(error).startswith(_NOT_FOUND_CODES):
            raise FileNotFoundError(path) from error
        raise


def _parse_ftp_timestamp(text: str | None) -> datetime | None:
    if text is None:
        return None
    return datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)


def _is_temp_or_checksum_file(name: str) -> bool:
    return name.startswith(".") and name.endswith((PARTIAL_SUFFIX, ".crc"))
