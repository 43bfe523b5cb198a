"""PyArrow file systems for the executors' Python workers, which cannot access Spark's Hadoop file systems."""

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

from scenebook.sinks.folders import Folder

S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps PyArrow S3 client options to their Hadoop configuration keys, without the `fs.s3a.` prefix.
S3_OPTIONS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}


def filesystem_from_uri(
    uri: str, get_hadoop_option: Callable[[str], str | None]
) -> fs.FileSystem | None:
    """Return a file system rooted at `uri` that can be serialized to tasks, or None if only Spark can open the URI."""
    scheme, bucket, path, *_ = urlsplit(uri)

    def get_s3_option(name: str) -> str | None:
        return (
            get_hadoop_option(f"fs.s3a.bucket.{bucket}.{name}")
            or get_hadoop_option(f"fs.s3a.{name}")
            or None
        )

    try:
        if scheme in S3_SCHEMES:
            filesystem = fs.S3FileSystem(
                **{option: get_s3_option(name) for option, name in S3_OPTIONS.items()}
            )
            return fs.SubTreeFileSystem(bucket + unquote(path), filesystem)
        filesystem, path = fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return None
    return fs.SubTreeFileSystem(path, filesystem)


def get_executor_filesystem(folder: Folder) -> fs.FileSystem | None:
    """Call `filesystem_from_uri` with the folder's resolved URI, since only the Hadoop client knows the mount table."""
    return filesystem_from_uri(
        folder.target_uri, folder.spark._jsc.hadoopConfiguration().get
    )
