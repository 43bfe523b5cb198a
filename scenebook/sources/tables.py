"""The service's input tables. Their schemas are declared here and never inferred."""

from pyspark.sql import DataFrame, SparkSession

JOB_DETAIL_SCHEMA = """struct<
    jobId: string, jobName: string, jobQueue: string, jobDefinition: string, status: string, statusReason: string,
    createdAt: bigint, startedAt: bigint, stoppedAt: bigint,
    attempts: array<struct<
        container: struct<containerInstanceArn: string, exitCode: int>,
        startedAt: bigint, stoppedAt: bigint, statusReason: string>>,
    retryStrategy: struct<attempts: int>,
    timeout: struct<attemptDurationSeconds: int>,
    container: struct<
        image: string, vcpus: int, memory: int, exitCode: int,
        environment: array<struct<name: string, value: string>>>>"""

INVENTORY_FILE_SCHEMA = (
    "bucket string, key string, version_id string, is_latest boolean, is_delete_marker boolean, "
    "last_modified_date timestamp"
)

LISTED_JOB_SCHEMA = "job_id string, job_name string, job_queue string, status string, created_at timestamp, started_at timestamp"

QUEUE_MESSAGE_SCHEMA = (
    "message_id string, sent_at timestamp, failure_type string, body string"
)

SCHEMAS = {
    "landing_messages": (
        "receipt_id bigint, message_id string, delivery_id bigint, delivery_pos int, sent_at timestamp, "
        "received_at timestamp, receive_count int, body string"
    ),
    "aux_objects": "key string, size bigint, last_modified timestamp",
    "queue_jobs": LISTED_JOB_SCHEMA,
    "queue_listings": f"{LISTED_JOB_SCHEMA}, listed_at timestamp",
    "job_events": (
        "event_id string, event_time timestamp, source string, detail_type string, account string, "
        f"cloud_region string, resources array<string>, detail {JOB_DETAIL_SCHEMA}"
    ),
    "retry_messages": QUEUE_MESSAGE_SCHEMA,
    "dead_letters": QUEUE_MESSAGE_SCHEMA,
    "ledger_puts": (
        "put_id bigint, put_at timestamp, granule_id string, source_granule_id string, attempt int, state string, "
        "job_info string"
    ),
    "ledger_objects": "key string, last_modified timestamp, body string",
    "ledger_inventory": f"{INVENTORY_FILE_SCHEMA}, dt string",
    "lookup_requests": "request_id bigint, granule_id string, source_granule_id string, attempt int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or an optionally partitioned folder.

    Tables that jobs append to are partitioned by `batch`, which is dropped because it is not part of the schema.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .drop("batch")
    )
