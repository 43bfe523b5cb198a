"""Inventory reports in the object store's delivery layout.

    data/.../*.parquet          data files, without the report time
    hive/dt=<time>/symlink.txt  a manifest listing the report's data files, one path per line

A report exists once its manifest does, and consists of exactly the files listed there.
"""

import json
import re
from collections import defaultdict
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, regexp_extract

from scenebook.functions import utc
from scenebook.operators.inventory import REPORT_TIME_FORMAT
from scenebook.operators.skew import fits_broadcast
from scenebook.sinks.folders import Folder, WorkFolder
from scenebook.sources.tables import INVENTORY_FILE_SCHEMA, SCHEMAS

MANIFEST_FILE = "symlink.txt"
CONTENTS_FILE = "contents.json"


class ReportStore:
    def __init__(self, folder: Folder):
        self.folder = folder
        self._manifests = folder / "hive"

    def publish(self, dt: str, rows: DataFrame) -> None:
        """Publish a report, replacing any existing report with the same `dt`."""
        files = WorkFolder(self.folder / "data", dt)
        rows.write.parquet(files.path)
        self._write_manifest(dt, files)

    def publish_all(self, inventory: DataFrame) -> None:
        """Publish one report per `dt` in a single pass over `inventory`."""
        files = WorkFolder(self.folder / "data", "reports")
        inventory.write.partitionBy("dt").parquet(files.path)
        for dt in files.names("dt="):
            self._write_manifest(dt, files / f"dt={dt}")

    def _write_manifest(self, dt: str, files: Folder) -> None:
        location = files.qualified_path
        paths = "".join(f"{location}/{name}\n" for name in files.names())
        (self._manifests / f"dt={dt}").replace_text(MANIFEST_FILE, paths)

    def read_report(self, dt: str) -> DataFrame:
        return self._read([f"dt={dt}/{MANIFEST_FILE}"])

    def read(self, start: datetime, end: datetime) -> DataFrame:
        """Read the reports generated on the hour from `start` to `end`, inclusive. No other manifest is opened."""
        manifests = {
            path.partition("/")[0].removeprefix("dt="): path
            for path in self._manifests.find(f"dt=*/{MANIFEST_FILE}")
        }
        return self._read(
            [path for dt, path in manifests.items() if _is_hour_between(dt, start, end)]
        )

    def _read(self, manifests: list[str]) -> DataFrame:
        """Read the manifests on the executors, then load all listed files in a single scan.

        Only the paths are collected to the driver, which needs them for any scan. A file's rows are returned once per
        manifest entry.
        """
        spark = self.folder.spark
        lines = spark.read.text(
            [f"{self._manifests.path}/{path}" for path in manifests],
            recursiveFileLookup=True,
        )
        dt = regexp_extract("_metadata.file_path", "/dt=([^/]*)/[^/]*$", 1)
        entries = lines.filter(col("value") != "").select(dt, "value").collect()
        if not entries:
            return spark.read.schema(SCHEMAS["ledger_inventory"]).parquet()

        files = {path: Folder(spark, path).scanned_path for _, path in entries}
        reports = spark.createDataFrame(
            pa.Table.from_pylist(
                [{"file": files[path], "dt": dt} for dt, path in entries]
            )
        )
        reports = broadcast(reports) if fits_broadcast(spark, len(entries)) else reports
        reader = spark.read.schema(INVENTORY_FILE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        rows = reader.parquet(*{file: path for path, file in files.items()}.values())
        return (
            rows.withColumn("file", col("_metadata.file_path"))
            .join(reports, "file")
            .drop("file")
        )


def _is_hour_between(dt: str, start: datetime, end: datetime) -> bool:
    if not re.fullmatch("[0-9]{4}(-[0-9]{2}){3}-00", dt):
        return False
    try:
        report_time = datetime.strptime(dt, REPORT_TIME_FORMAT)
    except ValueError:
        return False
    return utc.to_utc(start) <= utc.to_utc(report_time) <= utc.to_utc(end)


class InventoryMirror:
    """A persistent copy of the inventory, partitioned by `dt`. The contents file records each report's location.

    A sweep removes reports from the mirror, but only deletes files written by this run. Folders from earlier runs are
    just marked as `expired`, or as `superseded` by a more complete copy, and left to the storage lifecycle rule.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._added = WorkFolder(folder, "reports")
        contents = (
            json.loads(folder.read_text(CONTENTS_FILE))
            if folder.has(CONTENTS_FILE)
            else {}
        )
        self._kept: dict[str, str] = contents.get("kept", {})
        self._expired: dict[str, str] = contents.get("expired", {})
        self._superseded: list[str] = contents.get("superseded", [])
        self._sizes: dict[str, int] = contents.get("sizes", {})

    def add_new(self, inventory: DataFrame, cutoff: str) -> None:
        """Copy reports that were never mirrored, plus any at or after `cutoff` that are missing or incomplete."""
        row_counts = dict(
            inventory.filter(col("dt") != "").groupBy("dt").count().collect()
        )
        complete_dts = {
            dt for dt in self._kept if self._sizes.get(dt) == row_counts.get(dt)
        }
        mirrored = self._kept | self._expired
        if dts_to_copy := [
            dt
            for dt in row_counts
            if dt not in mirrored or (dt >= cutoff and dt not in complete_dts)
        ]:
            inventory.filter(col("dt").isin(dts_to_copy)).write.partitionBy(
                "dt"
            ).parquet(self._added.path)
            run = self._added.path.rpartition("/")[2]
            self._superseded += [mirrored[dt] for dt in dts_to_copy if dt in mirrored]
            self._expired = {
                dt: path for dt, path in self._expired.items() if dt not in dts_to_copy
            }
            self._kept |= {
                unquote(name): f"{run}/dt={name}" for name in self._added.names("dt=")
            }
            self._sizes |= {dt: row_counts[dt] for dt in dts_to_copy}
            self._save()

    def sweep(self, cutoff: str) -> None:
        """Expire the reports whose `dt` sorts before `cutoff`, leaving the other reports' files untouched."""
        if expired := {
            dt: self._kept.pop(dt) for dt in sorted(self._kept) if dt < cutoff
        }:
            self._expired |= expired
            self._save()
        for path in expired.values():
            self._added.delete(path.partition("/")[2])

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(SCHEMAS["ledger_inventory"])
        dts_by_run = defaultdict(list)
        for dt, path in self._kept.items():
            dts_by_run[path.partition("/")[0]].append(dt)
        dfs = (
            reader.parquet(f"{self.folder.path}/{run}").filter(col("dt").isin(dts))
            for run, dts in dts_by_run.items()
        )
        return reduce(DataFrame.union, dfs, reader.parquet())

    def _save(self) -> None:
        contents = {
            "kept": self._kept,
            "expired": self._expired,
            "superseded": self._superseded,
            "sizes": self._sizes,
        }
        self.folder.replace_text(CONTENTS_FILE, json.dumps(contents, indent=1))
