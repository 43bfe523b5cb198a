import json

import pytest
from scenebook.plans.inventory import ledger_report
from scenebook.plans.ledger import ledger_export_json, ledger_store_sync
from tests import builders as make
from tests.support import rows, values, write_tables

LEDGER_OBJECTS = [
    make.stored("SUCCESS", 0, state="FAILURE_RETRYABLE", job_info={"jobId": "j0"}),
    make.stored("SUCCESS", 10),
    make.stored("SUCCESS", 2) | {"body": ""},
    make.stored("SUBMITTED", 0),
    make.stored("SUBMITTED", 2),
    make.stored("SUBMITTED", 0, tile="TB"),
    make.stored("SUBMITTED") | {"key": make.ledger_key("SUBMITTED", "json")},
]


@pytest.fixture
def tables(data):
    return write_tables(data, ledger_objects=LEDGER_OBJECTS)


@pytest.fixture
def store_dir(tmp_path):
    for ledger_object in LEDGER_OBJECTS:
        path = tmp_path / "store" / ledger_object["key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(ledger_object["body"])
    return str(tmp_path / "store")


def test_ledger_report_builds_inventory_from_directory(spark, store_dir):
    report_df = ledger_report(spark, "unused", store_dir=store_dir)
    assert values(report_df, "outcome", "objects") == [("submitted", 4), ("success", 3)]
