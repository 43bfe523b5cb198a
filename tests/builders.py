"""Row builders for the input tables. All scenes, messages and jobs are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta

T0 = datetime(2025, 3, 20, tzinfo=UTC)
HOST_LOST_REASON = "Host EC2 (node-1) was taken back"


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def epoch_millis(minutes: float | None) -> int | None:
    return None if minutes is None else round(at(minutes).timestamp() * 1000)


def granule(tile: str = "T18TYN", day: int = 10, platform: str = "S30") -> str:
    """Return the ID of a granule acquired on the given day of January 2024."""
    return f"SCN.{platform}.{tile}.2024{day:03d}T154921.v2.0"


def source(tile: str = "T18TYN", day: int = 10) -> str:
    return f"K2A_OPTL1C_202401{day:02d}T154921_N0611_R011_{tile}_20240201T000000"


def s3_event_record(key: str) -> dict:
    return {"s3": {"bucket": {"name": "inbox"}, "object": {"key": key, "size": 5}}}


def s3_notification_body(*records: str | dict | None) -> str:
    """Build a landing message body. Each string argument becomes a valid S3 event record with that key."""
    event_records = [
        s3_event_record(record) if isinstance(record, str) else record
        for record in records
    ]
    return json.dumps(
        {"Type": "Notification", "Message": json.dumps({"Records": event_records})}
    )


def receipt_row(
    receipt_id: int, body: str | None, minute: float = 0, **overrides
) -> dict:
    return {
        "receipt_id": receipt_id,
        "message_id": f"m{receipt_id}",
        "delivery_id": receipt_id,
        "delivery_pos": 0,
        "sent_at": at(minute),
        "received_at": at(minute),
        "body": body,
    } | overrides


def landing(
    receipt_id: int, tile: str, day: int = 10, minute: float = 0, **overrides
) -> dict:
    return receipt_row(
        receipt_id,
        s3_notification_body(f"inbox/{source(tile, day)}.zip"),
        minute,
        **overrides,
    )


def aux_file_row(day: int, minute: float = -1000, product: str = "VJ104ANC") -> dict:
    return {
        "key": f"lasrc_aux/LADS/2024/{product}.A2024{day:03d}.grid",
        "last_modified": at(minute),
    }


def batch_job_rows(
    count: int, status: str | None = "RUNNING", queue: str | None = "scene-main"
) -> list[dict]:
    return [
        {"job_id": f"q{i}", "job_name": "job", "job_queue": queue, "status": status}
        for i in range(count)
    ]


def environment(
    granule_id: str | None = granule(),
    source_id: str | None = source(),
    attempt: object = 0,
) -> list[dict]:
    variables = {
        "GRANULE_ID": granule_id,
        "SOURCE_GRANULE_ID": source_id,
        "ATTEMPT": str(attempt),
    }
    return [{"name": name, "value": value} for name, value in variables.items()]


def job_attempt(
    host: str | None = "node-1",
    exit_code: int | None = None,
    reason=HOST_LOST_REASON,
    start=0,
    stop=1,
) -> dict:
    container = {"containerInstanceArn": host, "exitCode": exit_code}
    return {
        "container": container,
        "startedAt": epoch_millis(start),
        "stoppedAt": epoch_millis(stop),
        "statusReason": reason,
    }


def event(
    event_id: str,
    exit_code: int | None = 0,
    minute: float = 0,
    variables: list | None = None,
    **detail,
) -> dict:
    """Build a job completion event. By default, the job has used all three of its attempts."""
    container = {
        "exitCode": exit_code,
        "environment": environment() if variables is None else variables,
    }
    return {
        "event_id": event_id,
        "event_time": at(minute),
        "source": "aws.batch",
        "detail_type": "Job status changed",
        "account": "account",
        "cloud_region": "region",
        "detail": {
            "jobId": f"job-{event_id}",
            "jobQueue": "scene-main",
            "jobDefinition": "job-definition/cloud-mask:5",
            "status": "SUCCEEDED" if exit_code == 0 else "FAILED",
            "statusReason": (
                HOST_LOST_REASON if exit_code is None else "Main step ended"
            ),
            "attempts": [job_attempt()] * 3,
            "retryStrategy": {"attempts": 3},
            "container": container,
        }
        | detail,
    }


def queue_message(
    message_id: str, body: dict | str | None = None, minute: float = 0, **fields
) -> dict:
    """Build a retry or dead-letter message from `body`, or from a default event merged with `fields` if given."""
    if fields:
        body = {"granule_id": granule(), "source_granule_id": source()} | fields
    serialized_body = json.dumps(body) if isinstance(body, dict) else body
    return {
        "message_id": message_id,
        "sent_at": at(minute),
        "failure_type": "RETRYABLE",
        "body": serialized_body,
    }


def put(
    put_id: int,
    state: str | None,
    attempt: int | None = 0,
    minute: float | None = None,
    **overrides,
) -> dict:
    return {
        "put_id": put_id,
        "put_at": at(put_id if minute is None else minute),
        "granule_id": granule(),
        "source_granule_id": source(),
        "attempt": attempt,
        "state": state,
        "job_info": None,
    } | overrides


def ledger_key(state: str, attempt: object = 0, tile: str = "T18TYN") -> str:
    return (
        f"logs/state={state.lower()}/platform=S30/acquisition_date=2024-01-10/granule_id={granule(tile)}"
        f"/source_granule_id={source(tile)}/attempt={attempt}.json"
    )


def stored(
    path_state: str,
    attempt: int = 0,
    tile: str = "T18TYN",
    minute: float = -1000,
    **body_overrides,
) -> dict:
    body = {
        "granule_id": granule(tile),
        "source_granule_id": source(tile),
        "attempt": attempt,
        "state": path_state,
    }
    return {
        "key": ledger_key(path_state, attempt, tile),
        "last_modified": at(minute),
        "body": json.dumps(body | body_overrides),
    }


def listed(dt: str, key: str, **overrides) -> dict:
    row = {
        "bucket": "scene-ledger",
        "key": key,
        "is_latest": True,
        "is_delete_marker": False,
        "last_modified_date": T0,
    }
    return row | {"dt": dt} | overrides
