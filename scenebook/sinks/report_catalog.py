"""Registers the inventory table and its reporting view in the Spark catalog, so later sessions can query them by name."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from scenebook.functions import ledger_keys, sql_text
from scenebook.functions.sql_text import literal
from scenebook.sinks.folders import DEFAULT_PARTITION_NAME, Folder, WorkFolder
from scenebook.sources.tables import SCHEMAS


class ReportCatalog:
    """A table stored in `folder` with one partition per report, and a view of the latest report."""

    def __init__(self, folder: Folder, database: str, table: str, view: str):
        self._folder, self._sql = folder, folder.spark.sql
        self.database = sql_text.name(database)
        self.table = sql_text.name(database, table)
        self.view = sql_text.name(database, view)

    def define(self) -> None:
        """Create the database, table and view if they do not exist.

        The view selects the latest report at query time, so it never needs refreshing.
        """
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {literal(self._folder.qualified_path)}"
        )
        (self._folder / "table").create()
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({SCHEMAS['ledger_inventory']}) USING parquet "
            f"PARTITIONED BY (dt) LOCATION {literal((self._folder / 'table').qualified_path)}"
        )
        fields = ", ".join(
            f"{expr} AS {name}"
            for name, expr in ledger_keys.lenient_field_exprs("key").items()
        )
        self._sql(
            f"CREATE VIEW IF NOT EXISTS {self.view} AS SELECT {fields}, last_modified_date, key FROM {self.table} "
            f"WHERE dt = (SELECT max(dt) FROM {self.table}) AND is_latest AND NOT is_delete_marker"
        )

    def publish(self, inventory: DataFrame) -> None:
        """Add or replace the report partition for each `dt`. Readers see a partition only once it is fully written."""
        reports_dir = WorkFolder(self._folder, "reports")
        inventory.write.partitionBy("dt").parquet(reports_dir.path)
        existing_partitions = {
            unquote(spec)
            for (spec,) in self._sql(f"SHOW PARTITIONS {self.table}").collect()
        }
        for dt in reports_dir.names("dt="):
            if dt != DEFAULT_PARTITION_NAME:
                partition = f"PARTITION (dt = {literal(unquote(dt))})"
                location = f"{reports_dir.qualified_path}/dt={dt}"
                alter_clause = (
                    f"{partition} SET"
                    if f"dt={unquote(dt)}" in existing_partitions
                    else f"ADD {partition}"
                )
                self._sql(
                    f"ALTER TABLE {self.table} {alter_clause} LOCATION {literal(location)}"
                )
