"""Snapshots that Spark reads as partitioned, bucketed and sorted tables.

Spark gets bucketing metadata only from its catalog, so each snapshot is registered as an external table on first
read. The files are the source of truth, so a session with an empty catalog can resume where another stopped.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from scenebook.functions import sql_text
from scenebook.sinks.folders import DEFAULT_PARTITION_NAME, SCHEMA_FILE, Folder

# Session option for the number of buckets per partition. If unset, a new table gets one per core and an existing table
# keeps its bucket count. If it differs from a table's bucket count, the next merge rewrites the entire table.
BUCKETS = "spark.scenebook.buckets"

TABLE_METADATA_FILE = "_table.json"

# Partition column values, as strings.
Partition = tuple[str | None, ...]


def parquet_lookup_options(column: str) -> dict[str, str]:
    """Return Parquet write options for point lookups on files sorted by `column`.

    The Bloom filter skips row groups whose min/max range covers the value without containing it, and the page index
    then narrows the read to a few small pages.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.size": str(32 << 20),
        "parquet.page.row.count.limit": "1000",
    }


@dataclass(frozen=True)
class BucketLayout:
    """Table layout with one file per bucket in each partition, optimized for lookups on the first `sort_by` column."""

    bucket_by: Sequence[str]
    sort_by: Sequence[str]
    partition_by: Sequence[str] = ()


class BucketedSnapshots:
    """Versioned snapshots that each write a subset of partitions and reuse the rest from earlier versions."""

    def __init__(self, folder: Folder, layout: BucketLayout):
        self.folder = folder
        self.layout = layout
        self._spark = folder.spark
        self._entered: list[str] = []

    def _facts(self, version: int) -> dict:
        return json.loads(
            self.folder.read_text(
                f"{Folder.version_name(version)}/{TABLE_METADATA_FILE}"
            )
        )

    def buckets(self, version: int) -> int:
        return self._facts(version)["buckets"]

    def next_buckets(self) -> int:
        latest = self.folder.latest_version()
        default_buckets = (
            self.buckets(latest)
            if latest >= 0
            else self._spark.sparkContext.defaultParallelism
        )
        return int(self._spark.conf.get(BUCKETS, str(default_buckets)))

    def deal(self, df: DataFrame, buckets: int) -> DataFrame:
        """Repartition `df` by the bucket columns so that task `n` holds the rows of bucket `n`."""
        return df.repartition(buckets, *self.layout.bucket_by)

    def places(self, version: int) -> dict[Partition, str]:
        """Map each partition of a snapshot to its relative path."""
        locations = {}
        for path in self.folder.find(
            "/".join(["v*", *(f"{column}=*" for column in self.layout.partition_by)])
        ):
            version_dir, *segments = path.split("/")
            if version_dir <= Folder.version_name(version):
                values = (unquote(segment.partition("=")[2]) for segment in segments)
                locations[
                    tuple(
                        None if value == DEFAULT_PARTITION_NAME else value
                        for value in values
                    )
                ] = path
        return locations

    def publish(
        self,
        version: int,
        bucketed_df: DataFrame,
        buckets: int,
        replaced: Iterable[Partition] = (),
    ) -> None:
        """Write the partitions in `bucketed_df`, the output of `deal`. Partitions in `replaced` with no rows become empty."""
        layout = self.layout
        previous = self.folder.latest_version()
        with self.folder.drafting(Folder.version_name(version)) as staging:
            writer = bucketed_df.write.partitionBy(*layout.partition_by).bucketBy(
                buckets, *layout.bucket_by
            )
            options = {
                "path": staging.qualified_path,
                **parquet_lookup_options(layout.sort_by[0]),
            }
            table = _new_table_name()
            writer.sortBy(*layout.sort_by).saveAsTable(table, "parquet", **options)
            self._spark.sql(f"DROP TABLE {table}")
            for partition in replaced:
                spec = zip(layout.partition_by, partition, strict=True)
                (
                    staging
                    / "/".join(
                        f"{name}={quote(value or DEFAULT_PARTITION_NAME)}"
                        for name, value in spec
                    )
                ).create()
            staging.write_text(SCHEMA_FILE, bucketed_df.schema.json())
            staging.write_text(
                TABLE_METADATA_FILE,
                json.dumps({"table": _new_table_name(), "buckets": buckets}),
            )
        # Retain the previous snapshot, which readers may still be using.
        self.folder.withdraw_own(
            keep=2,
            in_use={path.partition("/")[0] for path in self.places(previous).values()},
        )

    def read(self, version: int) -> DataFrame:
        table = self._facts(version)["table"]
        if not self._spark.catalog.tableExists(table):
            self._enter(version, table)
        return self._spark.table(table).select(
            *self.folder.schema(Folder.version_name(version)).names
        )

    def _enter(self, version: int, table: str) -> None:
        """Register the table under a staging name, then rename it, so readers never see it without its partitions."""
        layout = self.layout
        name = Folder.version_name(version)
        staging_table = _new_table_name()
        schema_ddl = self.folder.schema(name).toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY {_format_column_list(layout.partition_by)}"
            if layout.partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE {staging_table} ({schema_ddl}) USING parquet {partition_clause} CLUSTERED BY {_format_column_list(layout.bucket_by)} "
            f"SORTED BY {_format_column_list(layout.sort_by)} INTO {self.buckets(version)} BUCKETS {self._location(name)}"
        )
        if layout.partition_by and (locations := self.places(version)):
            clauses = (
                f"{self._specification(partition)} {self._location(path)}"
                for partition, path in locations.items()
            )
            self._spark.sql(f"ALTER TABLE {staging_table} ADD {' '.join(clauses)}")
        try:
            self._spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        except AnalysisException:
            if not self._spark.catalog.tableExists(table):
                raise
            self._spark.sql(f"DROP TABLE {staging_table}")
            return
        self._entered.append(table)
        if len(self._entered) > 2:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._entered.pop(0)}")

    def _location(self, path: str) -> str:
        return f"LOCATION {sql_text.literal(f'{self.folder.qualified_path}/{path}')}"

    def _specification(self, partition: Partition) -> str:
        spec = zip(self.layout.partition_by, partition, strict=True)
        values = (
            f"{sql_text.name(name)} = {sql_text.literal(value or DEFAULT_PARTITION_NAME)}"
            for name, value in spec
        )
        return f"PARTITION ({', '.join(values)})"


def _format_column_list(columns: Sequence[str]) -> str:
    return f"({', '.join(map(sql_text.name, columns))})"


def _new_table_name() -> str:
    return f"scenebook_{uuid.uuid4().hex}"
