import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from scenebook.plans.inventory import (
    granule_processing_events,
    inventory_manifest_scan,
    inventory_retention,
    ledger_report,
    reporting_catalog,
    store_version_expiry,
)
from scenebook.sinks.folders import Folder
from scenebook.sinks.report_catalog import ReportCatalog
from scenebook.sources.tables import read_table
from tests import builders as make
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_reference_sql,
    values,
    write_tables,
)

OLD, NEW = "2025-01-20-01-00", "2025-01-21-01-00"
LEDGER_KEY = make.ledger_key("SUCCESS", 3)


def test_sql_view_exposes_live_objects_from_latest_report(spark, data):
    inventory_rows = [
        make.listed(OLD, "older"),
        make.listed(NEW, LEDGER_KEY),
        make.listed(
            NEW, "logs/outcome=failed/acquisition_date=2024-02-30/attempt=99999999999"
        ),
        make.listed(NEW, "replaced", is_latest=False),
        make.listed(NEW, "unknown", is_delete_marker=None),
    ]
    granule_processing_events(
        spark, write_tables(data, ledger_inventory=inventory_rows)
    )
    view_df = spark.sql(
        "SELECT outcome, acquisition_date IS NULL AS undated, attempt FROM granule_processing_events"
    )
    assert values(view_df, "outcome", "undated", "attempt") == [
        ("failed", True, None),
        ("success", False, 3),
    ]


def test_report_rerun_overwrites_only_its_own_partition(spark, data, out):
    tables = write_tables(data, ledger_objects=[make.stored("SUCCESS")])
    for day in (20, 21):
        ledger_report(spark, tables, out, report_time=datetime(2025, 1, day, 1))
    write_tables(data, ledger_objects=[make.stored("SUCCESS", 1)])
    ledger_report(spark, tables, out, report_time=datetime(2025, 1, 21, 1))

    totals_df = inventory_manifest_scan(
        spark, "unused", reports_dir=f"{out}/inventories"
    )
    assert values(totals_df, "dt", "listed") == [(OLD, 1), (NEW, 2)]


def test_scan_reads_only_visible_manifests_and_uses_manifest_timestamp(
    spark, data, out
):
    tables = write_tables(
        data,
        ledger_inventory=[
            make.listed(OLD, LEDGER_KEY),
            make.listed(NEW, LEDGER_KEY),
            make.listed(NEW, "b"),
        ],
    )
    inventory_manifest_scan(spark, tables, out)
    manifests_dir = Path(out) / "inventories" / "hive"
    (manifests_dir / f"dt={NEW}").rename(manifests_dir / "dt=2025-01-22-05-00")
    for dt in ("2025-01-01-00-00", "2025-01-25-01-30"):
        (manifests_dir / f"dt={dt}").mkdir()
        (manifests_dir / f"dt={dt}" / "symlink.txt").write_text(
            "/no/such/file.parquet\n"
        )

    reports_dir = str(manifests_dir.parent)
    totals_df = inventory_manifest_scan(spark, "unused", reports_dir=reports_dir)
    assert values(totals_df, "dt", "listed") == [(OLD, 1), ("2025-01-22-05-00", 2)]
    assert inventory_manifest_scan(
        spark, "unused", reports_dir=reports_dir, now=datetime(2025, 1, 19)
    ).isEmpty()


def test_retention_is_idempotent_and_does_not_rewrite_retained_files(spark, data, out):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(out).rglob("*")
            if file.is_file()
        }

    expired_dt = "2025-01-01-01-00"
    latest_dt = "2025-02-01-01-00"
    tables = write_tables(
        data,
        ledger_inventory=[make.listed(dt, LEDGER_KEY) for dt in (expired_dt, OLD, NEW)],
    )
    assert values(inventory_retention(spark, tables, out), "dt", "rows_after") == [
        (expired_dt, 0),
        (OLD, 1),
        (NEW, 1),
    ]
    initial_mtimes = get_file_mtimes()
    assert not [file for file in initial_mtimes if expired_dt in str(file)]
    assert values(inventory_retention(spark, tables, out), "rows_after") == [0, 1, 1]
    assert get_file_mtimes() == initial_mtimes

    write_tables(data, ledger_inventory=[make.listed(latest_dt, LEDGER_KEY)])
    result_df = inventory_retention(
        spark,
        tables,
        out,
        now=datetime.strptime(NEW, "%Y-%m-%d-%H-%M"),
        retention_days=0,
    )
    assert values(result_df, "dt", "rows_after") == [
        (expired_dt, 0),
        (OLD, 0),
        (NEW, 1),
        (latest_dt, 1),
    ]
    assert {
        item for item in initial_mtimes.items() if NEW in str(item[0])
    } <= get_file_mtimes().items()
    assert json.loads(Path(out, "inventory/contents.json").read_text())[
        "expired"
    ].keys() == {expired_dt, OLD}


def test_view_reflects_republished_report_in_new_session(spark, data, tmp_path, out):
    special_dt = "2025-02-01 it's 50%/${x}"
    tables = write_tables(
        data,
        ledger_inventory=[
            make.listed(OLD, LEDGER_KEY),
            *[make.listed(special_dt, LEDGER_KEY)] * 2,
        ],
    )
    summary_df = reporting_catalog(
        spark, tables, out, database="reports", table="listings", view="newest"
    )
    assert values(summary_df, "stage", "dt", "objects") == [
        ("after", special_dt, 2),
        ("before", OLD, 1),
    ]

    updated_tables = write_tables(
        tmp_path / "again",
        ledger_inventory=[make.listed(special_dt, "outcome=x/attempt=3")],
    )
    catalog = ReportCatalog(
        Folder(spark, out) / "catalog", "reports", "listings", "newest"
    )
    catalog.publish(read_table(spark, updated_tables, "ledger_inventory"))
    new_session = spark.newSession()
    assert values(
        new_session.sql("SELECT * FROM reports.newest"), "outcome", "attempt"
    ) == [("x", 3)]
    assert values(new_session.table("reports.listings"), "dt") == [OLD, special_dt]


def test_reads_many_reports_in_single_parquet_scan(spark, tmp_path):
    times = [datetime(2025, 1, 1) + timedelta(hours=hour) for hour in range(1000)]
    data_dir = tmp_path / "data é 100%"
    data_dir.mkdir()
    pq.write_table(pa.table({"key": ["shared"]}), data_dir / "shared.parquet")
    for n, report_time in enumerate(times):
        pq.write_table(
            pa.table({"key": ["own"] * (n % 3 + 1)}), data_dir / f"{n}.parquet"
        )
        manifest = (
            tmp_path / "hive" / f"dt={report_time:%Y-%m-%d-%H-%M}" / "symlink.txt"
        )
        manifest.parent.mkdir(parents=True)
        manifest.write_text(
            f"{data_dir}/{n}.parquet\n\n{'file:' * (n % 2)}{data_dir}/shared.parquet\n"
        )

    totals_df = inventory_manifest_scan(
        spark, "unused", reports_dir=str(tmp_path), start=times[0], now=times[-1]
    )
    assert physical_plan(totals_df).count(") Scan parquet") == 1
    assert [row_count for _, row_count in values(totals_df, "dt", "listed")] == [
        n % 3 + 2 for n in range(1000)
    ]


def test_retention_recopies_report_when_cutoff_moves_back_or_rows_are_added(
    spark, data, out
):
    tables = write_tables(
        data,
        ledger_inventory=[make.listed(OLD, LEDGER_KEY), make.listed(NEW, LEDGER_KEY)],
    )
    assert values(
        inventory_retention(spark, tables, out, retention_days=11), "rows_after"
    ) == [0, 1]
    write_tables(data, ledger_inventory=[make.listed(NEW, "late")])
    assert values(inventory_retention(spark, tables, out), "dt", "rows_after") == [
        (OLD, 1),
        (NEW, 2),
    ]
    contents = json.loads(Path(out, "inventory/contents.json").read_text())
    assert not contents["expired"] and len(contents["superseded"]) == 2


def version(
    key: str,
    version_id: str | None,
    hours: int | None,
    current: bool | None = False,
    marker=False,
) -> dict:
    """Build an inventory row for an object version last modified `hours` hours after the expiry cutoff."""
    modified_at = (
        None
        if hours is None
        else datetime(2025, 1, 30, 13, tzinfo=UTC) + timedelta(hours=hours)
    )
    flags = {"is_latest": current, "is_delete_marker": marker}
    return make.listed(
        NEW, key, version_id=version_id, last_modified_date=modified_at, **flags
    )


def test_expires_noncurrent_versions_after_one_day_then_removes_orphaned_delete_markers(
    spark, data, out
):
    inventory_rows = [
        *(
            version("deleted", "a", -9),
            version("deleted", "b", -1, current=True, marker=True),
        ),
        *(
            version("just deleted", "c", -9),
            version("just deleted", "d", 0, current=True, marker=True),
        ),
        *(
            version("tied", "e", -9),
            version("tied", "f", -9),
            version("tied", "g", 5, current=None),
        ),
        *(
            version("same time", "h", -9),
            version("same time", "i", -9, current=True),
            version("same time", "j", None),
        ),
        make.listed(OLD, "deleted", version_id="long gone"),
    ]
    actions_df = store_version_expiry(
        spark, write_tables(data, ledger_inventory=inventory_rows), out
    )
    assert values(actions_df.filter("action = 'keep'"), "version_id") == list("cdefgij")
    requests_df = spark.read.parquet(
        f"{out}/version_sweeps/v0000000000/delete_requests"
    )
    assert values(requests_df, "phase", "version_id") == [(1, "a"), (1, "h"), (2, "b")]


def test_expiry_of_random_versions_matches_reference_sql_and_is_idempotent(
    spark, data, out, any_slices
):
    choice = Random(0).choice
    inventory_rows = [
        version(
            choice(["hot", *map(str, range(n % 150, n % 150 + 2))]),
            choice([None, *map(str, range(60))]),
            choice([None, *range(-5, 2)]),
            current=choice([False] * 4 + [True, None]),
            marker=choice([True, True, False, None]),
        )
        for n in range(700)
    ]
    tables = write_tables(data, ledger_inventory=inventory_rows)
    actions_df = store_version_expiry(spark, tables, out)
    assert_same_rows(actions_df, run_reference_sql(tables, "store_version_expiry"))
    assert set(values(actions_df, "action")) == {"expire", "drop_marker", "keep"}
    rerun_df = store_version_expiry(spark, f"{out}/version_sweeps/v0000000000")
    assert values(rerun_df, "action") == values(
        actions_df.filter("action = 'keep'"), "action"
    )
