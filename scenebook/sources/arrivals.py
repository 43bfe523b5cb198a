"""Incremental file discovery: finds the files that a job has not yet processed. A rewritten file counts as new."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, xxhash64

from scenebook.session import materialize_with_metrics
from scenebook.sinks.folders import Folder
from scenebook.sources.tables import read_table, table_path

FILE_LISTING_SCHEMA = "file string, size bigint, modified_ms bigint"


def _files(spark: SparkSession, path: str) -> DataFrame:
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select("path", "length", unix_millis("modificationTime")).toDF(
        "file", "size", "modified_ms"
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum that changes whenever a file at or under `path` is added, removed or rewritten."""
    return str(
        _files(spark, path).agg(F.sum(xxhash64("*").cast("decimal(38)"))).first()[0]
    )


def list_new_files(
    path: str, checkpoint: Folder, *other_checkpoints: Folder
) -> DataFrame:
    """List the files at or under `path` that are in no checkpoint. Checkpoints and result use `FILE_LISTING_SCHEMA`."""
    files = _files(checkpoint.spark, path)
    checkpoint_paths = [
        folder.path for folder in (checkpoint, *other_checkpoints) if folder.names()
    ]
    if not checkpoint_paths:
        return files
    processed = (
        checkpoint.spark.read.schema(FILE_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(*checkpoint_paths)
    )
    return files.join(processed, files.columns, "left_anti")


class IncrementalSource:
    """Reads the data added to an input table since the last `acknowledge` with the same `checkpoint`."""

    def __init__(self, checkpoint: Folder, data_dir: str, table: str):
        self._memory = checkpoint
        new_files = list_new_files(table_path(data_dir, table), checkpoint)
        self._files, self._found = materialize_with_metrics(
            new_files, since_ms=F.min("modified_ms")
        )
        # Open the table after listing new files, so that a file arriving in between is read twice rather than missed.
        self._table = read_table(checkpoint.spark, data_dir, table)

    def __bool__(self) -> bool:
        return self._found["rows"] > 0

    def rows(self) -> DataFrame:
        """Read all files at least as recent as the oldest new file, including processed ones. Older files are not opened."""
        since = timestamp_millis(lit(self._found["since_ms"]).cast("bigint"))
        return self._table.filter(col("_metadata.file_modification_time") >= since)

    def acknowledge(self) -> None:
        if self:
            self._memory.publish(
                Folder.version_name(self._memory.latest_version() + 1), self._files
            )
