"""Direct filesystem access from tasks, for binary files that Spark cannot seek in or write."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

from hopweave.storage import Location

# Maps Hadoop S3A config keys to the equivalent PyArrow S3 options.
S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


@dataclass(frozen=True)
class DirectFolder:
    """A folder URI with mount points resolved, plus the session's Hadoop ``settings``.

    Local and S3 paths use PyArrow's native filesystems. All other schemes use the Hadoop client,
    which requires ``libhdfs`` on the executors.
    """

    uri: str
    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, folder: Location) -> "DirectFolder":
        hadoop_conf = {
            key.removeprefix("spark.hadoop."): value
            for key, value in folder.spark.conf.getAll.items()
            if key.startswith(("spark.hadoop.", "fs.", "dfs."))
        }
        return cls(folder.resolved_uri(), hadoop_conf)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, folder = self._connect()
        return filesystem.open_input_file(f"{folder}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it on success, so failed tasks publish no partial file."""
        filesystem, folder = self._connect()
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            yield file
        filesystem.move(temp_path, f"{folder}/{name}")

    def _connect(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, path, _, _ = urlsplit(self.uri)
        path = unquote(path).rstrip("/")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a"):
            options = {
                option: self.settings.get(key) for key, option in S3_OPTIONS.items()
            }
            return fs.S3FileSystem(**options), authority + path
        return (
            fs.HadoopFileSystem(f"{scheme}://{authority}", 0, extra_conf=self.settings),
            path,
        )
