"""Folder operations on any Hadoop-compatible file system.

Results are written to a hidden staging path and renamed once complete. Like Spark's streaming checkpoints, this
relies on an atomic rename.
"""

import json
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scenebook.session import shared_folder

SCHEMA_FILE = "_schema.json"

# Placeholder for a null or empty value in a partition folder name.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A path wrapper with the file operations that the sinks need. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = self._hadoop("fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: list[str] = []

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    @property
    def qualified_path(self) -> str:
        return self._files.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    @property
    def target_uri(self) -> str:
        """The `uri` resolved through the ViewFs mount table. Unchanged if the folder is missing or contains mount points."""
        if not self.uri.startswith("viewfs:") or not self._files.exists(self._location):
            return self.uri
        prefix = (
            self._files.makeQualified(self._location).toUri().getPath().rstrip("/")
            + "/"
        )
        if any(
            mount.getMountedOnPath().toUri().getPath().startswith(prefix)
            for mount in self._files.getMountPoints()
        ):
            return self.uri
        return self._files.resolvePath(self._location).toUri().toASCIIString()

    @property
    def scanned_path(self) -> str:
        """The path as a scan reports it in `_metadata.file_path`."""
        return self._hadoop("fs.Path")(self.qualified_path).toUri().toString()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries that start with `prefix`, with the prefix removed."""
        if not self._files.exists(self._location):
            return []
        entries = self._relative_paths(self._files.listStatus(self._location))
        return [
            name.removeprefix(prefix)
            for name in entries
            if name.startswith(prefix) and name[0] not in "._"
        ]

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return self._relative_paths(self._files.globStatus(self._child(pattern)))

    def _relative_paths(self, statuses) -> list[str]:
        # Fetch all paths from the JVM as one string: a Py4J call per path would take seconds for a long log.
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        joined = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined[1:-1]}".split(f",{self.qualified_path}/")[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def stamp_in_name_order(self, pattern: str) -> None:
        """Set increasing modification times on matching files in name order, since streams read the oldest file first."""
        for time_ms, path in enumerate(self.find(pattern), time.time_ns() // 1_000_000):
            self._files.setTimes(self._child(path), time_ms, -1)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes, *, replace: bool = False) -> None:
        with closing(self._files.create(self._child(name), replace)) as stream:
            stream.write(content)

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file. Fails if it already exists."""
        self.write_bytes(name, text.encode())

    def replace_text(self, name: str, text: str) -> None:
        """Atomically overwrite a text file."""
        staging_name = _hidden_temp_name()
        self.write_text(staging_name, text)
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._child(staging_name), self._child(name), options)

    @contextmanager
    def drafting(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to `name` on success. Fails if another writer created `name` first."""
        staging_name = _hidden_temp_name()
        yield self / staging_name
        renamed = not self.has(name) and self._files.rename(
            self._child(staging_name), self._child(name)
        )
        # If a concurrent writer creates the target first, the rename still succeeds but nests the staging folder in it.
        if not renamed or self.has(f"{name}/{staging_name}"):
            raise FileExistsError(
                f"Cannot publish {self.path}/{name}; is another run writing to this folder?"
            )
        self._own.append(name)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Atomically write `rows` as Parquet to the subfolder `name`."""
        with self.drafting(name) as staging:
            rows.write.partitionBy(*partition_by).options(**options).parquet(
                staging.path
            )
            staging.write_text(SCHEMA_FILE, rows.schema.json())

    def withdraw_own(self, keep: int, in_use: Collection[str] = ()) -> None:
        """Delete the folders published by this instance, except the latest `keep` and those in `in_use`."""
        for name in [
            name
            for name in self._own[: max(len(self._own) - keep, 0)]
            if name not in in_use
        ]:
            self._own.remove(name)
            self._files.delete(self._child(name), True)

    @staticmethod
    def version_name(version: int) -> str:
        return f"v{version:010d}"

    def latest_version(self) -> int:
        """Return the highest published version, or -1 if there is none."""
        return max(map(int, self.names("v")), default=-1)

    def drafting_next_version(self) -> AbstractContextManager["Folder"]:
        return self.drafting(self.version_name(self.latest_version() + 1))

    def schema(self, name: str) -> StructType:
        """Return the stored schema of a published folder, which is available even if it has no rows."""
        return StructType.fromJson(json.loads(self.read_text(f"{name}/{SCHEMA_FILE}")))

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{name}")
            .select(*schema.names)
        )


class WorkFolder(Folder):
    """A working folder with a unique random name. This run owns all of its contents and can safely delete them."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def delete(self, name: str) -> None:
        if name in self.names():
            self._files.delete(self._child(name), True)

    def delete_file(self, path: str) -> None:
        if ".." in path.split("/"):
            raise ValueError(f"{path} does not lie in {self.path}")
        self._files.delete(self._child(path), False)

    def discard(self) -> None:
        self._files.delete(self._location, True)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder for `out_dir`, defaulting to a new working folder under the shared checkpoint folder."""
    return (
        Folder(spark, out_dir)
        if out_dir
        else WorkFolder(Folder(spark, shared_folder(spark)), "scenebook")
    )


def _hidden_temp_name() -> str:
    """Generate a unique temporary name that Spark's readers ignore."""
    return f"_draft-{uuid.uuid4().hex}"
