"""Operators for the ledger's object store representation: rows of key, last_modified and a JSON body."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    format_string,
    lit,
    map_from_entries,
    raise_error,
    rtrim,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from scenebook.functions import granule_ids, job_details, ledger_keys, strict_json
from scenebook.functions.columns import with_columns_once, position_in
from scenebook.functions.granule_events import MAX_ATTEMPT
from scenebook.operators import puts
from scenebook.operators.ledger import WRITE_ORDER
from scenebook.operators.lookups import few_values, first_in_lookup_order
from scenebook.operators.skew import first_row_per_key, salted_lookup_join
from scenebook.session import materialize
from scenebook.states import (
    ATTEMPT,
    FAILURES,
    PAIR_KEY,
    SLOT_KEY,
    STATES,
    SUBMITTED,
    SUCCESS,
)


def filter_objects(
    objects: DataFrame,
    prefix: str,
    state: str | None = None,
    pair: tuple[str, str] | None = None,
) -> DataFrame:
    """Filter objects by state, by granule/source pair, or both. The predicates are pushed down to the Parquet scan."""
    key = col("key")
    if state:
        objects = objects.filter(
            key.startswith(f"{ledger_keys.folder(prefix)}state={state.lower()}/")
        )
    if pair:
        objects = objects.filter(
            key.contains(f"/granule_id={pair[0]}/source_granule_id={pair[1]}/")
        )
    return objects


def _canonical_key(prefix: str) -> Column:
    return ledger_keys.build_key(prefix, col("path_state"), *map(col, ATTEMPT))


def parse_keys(objects: DataFrame, prefix: str) -> DataFrame:
    """Classify each object in `verdict`, and add the slot columns and `in_place` flag for records.

    `in_place` means the record is at its canonical key, the one a put to that slot writes to. Lookups and cleanup
    only find records at their canonical keys.
    """
    key = col("key")
    flagged = with_columns_once(
        objects, _is_record=ledger_keys.is_valid_record_key(prefix, key)
    )
    is_record = col("_is_record")
    with_slots = with_columns_once(
        flagged,
        **{name: when(is_record, part) for name, part in ledger_keys.slot(key).items()},
    )
    is_canonical = when(
        is_record, granule_ids.is_valid("granule_id") & (key == _canonical_key(prefix))
    )
    classification = (
        when(is_record, "record")
        .when(ledger_keys.is_attempt_file(key), "bad_path")
        .otherwise("ignored")
    )
    return with_slots.withColumns(
        {"verdict": classification, "in_place": is_canonical}
    ).drop("_is_record")


def parse_bodies(objects: DataFrame) -> DataFrame:
    """Parse the JSON bodies of objects with parsed keys, and add a `readable` flag.

    Readable bodies also populate `logged_state`, `job_id`, `job_info` (raw JSON), `parsed_job_info` and `ids_agree`,
    which is true if the body and the key identify the same attempt.
    """
    body = col("_body")
    extracted = with_columns_once(
        strict_json.with_parsed_json(objects, "_body", col("body")),
        _granule_id=strict_json.text(body, "$.granule_id"),
        _source_id=strict_json.text(body, "$.source_granule_id"),
        _has_attempt=strict_json.is_integer(body, "$.attempt"),
        _state=strict_json.text(body, "$.state"),
    )
    granule_id = col("_granule_id")
    source_id = col("_source_id")
    state = col("_state")
    has_attempt_fields = (
        granule_id.isNotNull() & source_id.isNotNull() & col("_has_attempt")
    )
    is_readable = has_attempt_fields & state.isin(*STATES).eqNullSafe(True)
    body_columns = {
        "logged_state": state,
        "job_id": strict_json.text(body, "$.job_info.jobId"),
        "job_info": strict_json.fragment(col("body"), body, "job_info"),
        "parsed_job_info": strict_json.member(body, "$.job_info"),
        "ids_agree": (granule_id == col("granule_id"))
        & (source_id == col("source_granule_id"))
        & strict_json.get_integer(body, "$.attempt").eqNullSafe(col("attempt")),
    }
    return extracted.select(
        *objects.columns,
        is_readable.alias("readable"),
        *(when(is_readable, value).alias(name) for name, value in body_columns.items()),
    )


def records(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the objects that are ledger records, with their keys and bodies parsed."""
    return parse_bodies(parse_keys(objects, prefix).filter(col("verdict") == "record"))


def to_ledger_table(objects: DataFrame, prefix: str) -> DataFrame:
    """Convert records at their canonical keys to ledger rows, with a null `put_id` and the key as `stored_key`."""
    return (
        records(objects, prefix)
        .filter("in_place")
        .select(
            *SLOT_KEY,
            "logged_state",
            lit(None).cast("bigint").alias("put_id"),
            col("key").alias("stored_key"),
            col("last_modified").alias("put_at"),
            "job_info",
        )
    )


def attempts_by_state(objects: DataFrame, prefix: str) -> DataFrame:
    """List the stored attempt numbers for each pair and state, without parsing object bodies."""
    return (
        parse_keys(objects, prefix)
        .filter("in_place")
        .groupBy(*PAIR_KEY, "path_state")
        .agg(
            sort_array(collect_list("attempt")).alias("attempts"),
            count("*").alias("records"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def get_pair_folders(
    spark: SparkSession, prefix: str, pair: tuple[str, str], state: str | None = None
) -> list[str]:
    """Return a pair's canonical folders for one state or all states. Platform and date are derived from the ID."""
    ids = [*map(lit, pair), lit(0)]
    keys = [
        ledger_keys.build_key(prefix, lit(name), *ids)
        for name in ([state.upper()] if state else STATES)
    ]
    return [
        key.rpartition("/")[0] for key in spark.sql("SELECT 1").select(*keys).first()
    ]


def filter_by_folders(objects: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Keep the objects under `folders`. Enables data skipping when objects are sorted by key, as in a store listing."""
    return objects.filter(
        reduce(or_, (col("key").startswith(f"{folder}/") for folder in folders))
    )


def _prefilter_by_requests(
    objects: DataFrame, requests: DataFrame, prefix: str
) -> DataFrame:
    """For small request sets, filter to the requested keys so the scan can prune by statistics and Bloom filters."""
    ids = [col(name) for name in ATTEMPT]
    keys = few_values(
        requests,
        array(*(ledger_keys.build_key(prefix, lit(state), *ids) for state in STATES)),
    )
    return objects if keys is None else objects.filter(col("key").isin(keys))


def _first_canonical_record(stored_records: DataFrame) -> DataFrame:
    return first_in_lookup_order(stored_records.filter("in_place"))


def look_up(
    requests: DataFrame, objects: DataFrame, prefix: str, *, must_exist: bool = False
) -> DataFrame:
    """Resolve each request as found, unreadable or missing, using the first state that contains its attempt.

    With `must_exist`, a missing attempt fails the job instead.
    """
    on_missing = (
        raise_error(format_string("No record for request %d", "request_id"))
        if must_exist
        else "missing"
    )
    lookup_status = (
        when(col("readable"), "found")
        .when(~col("readable"), "unreadable")
        .otherwise(on_missing)
    )
    stored_records = records(_prefilter_by_requests(objects, requests, prefix), prefix)
    joined = salted_lookup_join(
        requests,
        _first_canonical_record(stored_records),
        ATTEMPT,
        spread_by="request_id",
    )
    return joined.select(
        "request_id",
        lookup_status.alias("answer"),
        "key",
        "path_state",
        "logged_state",
        "job_id",
    )


def look_up_details(requests: DataFrame, objects: DataFrame, prefix: str) -> DataFrame:
    """Return the logged job details for each request `look_up` finds. Records are parsed once, not once per request."""
    job = col("_job")
    objects = _prefilter_by_requests(objects, requests, prefix)
    stored_records = with_columns_once(
        records(objects, prefix).drop("job_id"), _job=col("parsed_job_info")
    )
    summary = job_details.logged_summary_columns(job)
    with_details = with_columns_once(
        stored_records,
        has_details=(array_size(strict_json.names(job)) > 0).eqNullSafe(True),
        **summary,
    )
    with_job_state = with_details.withColumn(
        "job_state", job_details.outcome(col("exit_code"), col("status_reason"))
    )

    joined = salted_lookup_join(
        requests,
        _first_canonical_record(with_job_state),
        ATTEMPT,
        spread_by="request_id",
    )
    details = (
        when(col("has_details"), col(name)).alias(name)
        for name in (*summary, "job_state")
    )
    return joined.filter("readable").select("request_id", "has_details", *details)


def audit_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Run consistency checks on stored objects and return one row per object and finding."""
    parsed = parse_keys(objects, prefix)
    is_record = col("verdict") == "record"
    path_state = col("path_state")
    logged_state = col("logged_state")
    is_migrated = (path_state == SUCCESS) & logged_state.isin(*FAILURES)
    checks = {
        "bad_path": col("verdict") == "bad_path",
        "misfiled": ~col("in_place"),
        "unreadable": is_record & ~col("readable"),
        "id_mismatch": is_record & ~col("ids_agree"),
        "state_mismatch": (logged_state != path_state) & ~is_migrated,
    }
    finding = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    ).alias("finding")
    violations = (
        parse_bodies(parsed)
        .select("key", finding, "last_modified")
        .filter(col("finding").isNotNull())
    )
    leftovers = _with_leftover_flag(parsed.filter("in_place")).filter("leftover")
    return violations.union(leftovers.select("key", lit("leftover"), "last_modified"))


def _with_leftover_flag(canonical_records: DataFrame) -> DataFrame:
    """Add a `leftover` flag marking stale records that a later success should have cleaned up."""
    latest_success = F.max("last_modified").alias("success_at")
    successes = (
        canonical_records.filter(col("path_state") == SUCCESS)
        .groupBy(*PAIR_KEY)
        .agg(latest_success)
    )
    is_superseded = col("path_state").isin(SUBMITTED, *FAILURES) & (
        col("success_at") > col("last_modified")
    )
    return salted_lookup_join(
        canonical_records, successes, PAIR_KEY, spread_by="key"
    ).withColumn("leftover", is_superseded.eqNullSafe(True))


def plan_repairs(parsed: DataFrame, prefix: str) -> DataFrame:
    """Plan the copies and deletes that repair objects with parsed keys, with at most one request per `key`.

    Records are first mapped to their canonical keys, keeping the latest on conflict. Any cleanup missed after a
    success is then applied. Only net changes are emitted, so no copy's source is another copy's target.
    """
    repairable = materialize(
        parsed.filter(_has_canonical_key()).select("key", "last_modified", *SLOT_KEY)
    )
    latest_per_slot = _with_leftover_flag(
        first_row_per_key(repairable, SLOT_KEY, [desc("last_modified"), "key"])
    )
    state = col("path_state")
    is_leftover = col("leftover")
    cleaned = latest_per_slot.filter(~(is_leftover & (state == SUBMITTED))).withColumns(
        {
            "phase": position_in(WRITE_ORDER, state),
            "path_state": when(is_leftover, SUCCESS).otherwise(state),
        }
    )
    targets = (
        first_row_per_key(cleaned, SLOT_KEY, [desc("phase")])
        .select(_canonical_key(prefix), "key")
        .toDF("key", "source_key")
    )
    changed = (
        repairable.select("key")
        .join(targets, "key", "full")
        .filter(~col("key").eqNullSafe(col("source_key")))
    )
    action = when(col("source_key").isNull(), "delete").otherwise("copy")
    return changed.select("key", action.alias("action"), "source_key")


def find_unrepairable(parsed: DataFrame) -> DataFrame:
    """Return the misfiled records for which no canonical key can be derived from the granule ID."""
    unrepairable = parsed.filter((col("verdict") == "record") & ~_has_canonical_key())
    return unrepairable.select(
        "key", "last_modified", lit("no_proper_key").alias("reason")
    )


def _has_canonical_key() -> Column:
    return (
        granule_ids.is_valid("granule_id") & (granule_ids.platform("granule_id") != "")
    ).eqNullSafe(True)


def _key_violations() -> dict[str, Column]:
    parts = {
        "platform": granule_ids.platform("granule_id"),
        **{name: col(name) for name in PAIR_KEY},
    }
    valid_platform, valid_granule, valid_source = (
        part.rlike(rf"^{ledger_keys.PARTITION_PATTERNS[name]}\z")
        for name, part in parts.items()
    )
    return {
        "ids_unfit_for_key": ~(valid_platform & valid_granule & valid_source),
        "attempt_unfit_for_key": col("attempt") > MAX_ATTEMPT,
    }


def has_valid_key_fields() -> Column:
    """Return whether a record's IDs, platform and attempt are valid in an object key."""
    invalid_ids, invalid_attempt = _key_violations().values()
    return ~invalid_ids & ~invalid_attempt


def find_invalid_key_rows(rows: DataFrame) -> DataFrame:
    """Return the puts or records that would produce an invalid record key, with a `reason` column."""
    reason = coalesce(
        *(when(condition, name) for name, condition in _key_violations().items())
    )
    return rows.withColumn("reason", reason).filter(col("reason").isNotNull())


def screen(new_puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split puts into those valid for the object store and those rejected, with a `reason`."""
    valid, invalid = puts.split_by_validity(new_puts)
    return valid.filter(has_valid_key_fields()), invalid.union(
        find_invalid_key_rows(valid)
    )


def to_store_objects(ledger_records: DataFrame, prefix: str) -> DataFrame:
    """Add the object `key` and JSON `body` for each ledger record. A `job_info` object is embedded verbatim."""
    parsed = strict_json.with_parsed_json(ledger_records, "_job", col("job_info"))
    job_info = when(strict_json.is_object(col("_job")), col("job_info")).otherwise(
        "null"
    )
    base_json = to_json(struct(*ATTEMPT, col("logged_state").alias("state")))
    body = concat(rtrim(base_json, lit("}")), lit(',"job_info":'), job_info, lit("}"))
    return parsed.withColumns({"key": _canonical_key(prefix), "body": body}).drop(
        "_job"
    )


def build_store_requests(
    changes: DataFrame, existing: DataFrame, prefix: str
) -> DataFrame:
    """Build the store requests that apply `ledger.compute_slot_changes`: put a `body`, copy `from_key`, or delete.

    `existing` holds the stored records for the affected attempts. Slots that are already up to date are skipped.
    A late-arriving put can restore a record whose object an earlier request overwrote. Its body is then rewritten.
    """
    record_identity = struct("put_id", "stored_key")
    state = col("path_state")
    copyable_key = when(col("stored_key") == _canonical_key(prefix), col("stored_key"))
    existing_by_attempt = existing.groupBy(*ATTEMPT).agg(
        map_from_entries(collect_list(struct(state, record_identity))).alias("held"),
        collect_list(copyable_key).alias("sources"),
    )
    joined = changes.join(existing_by_attempt, list(ATTEMPT), "left")
    pending_changes = joined.filter(
        ~when(~col("deleted"), record_identity).eqNullSafe(
            try_element_at("held", state)
        )
    )
    can_copy = array_contains("sources", col("stored_key"))
    action = when(col("deleted"), "delete").when(can_copy, "copy").otherwise("put")
    return to_store_objects(pending_changes, prefix).select(
        "key",
        action.alias("action"),
        when(action == "copy", col("stored_key")).alias("from_key"),
        when(action == "put", col("body")).alias("body"),
    )
