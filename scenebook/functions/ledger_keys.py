"""Build and parse the object store keys of ledger records, which use Hive-style partitioning:

{prefix}/state=…/platform=…/acquisition_date=…/granule_id=…/source_granule_id=…/attempt={N}.json
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, substring_index

from scenebook.functions import granule_ids
from scenebook.functions.columns import position_in, value_at
from scenebook.functions.granule_events import ATTEMPT_PATTERN
from scenebook.states import STATES

# Partition names in path order, each with a regex for its allowed values.
PARTITION_PATTERNS = {
    "state": r"\w+",
    "platform": r"\w+",
    "acquisition_date": "[0-9-]+",
    "granule_id": r"[\w.]+",
    "source_granule_id": r"[\w.]+",
    "attempt": "[0-9]+",
}

# States as written in keys. A lookup avoids Spark's case-mapping tables, which take seconds to build on each executor.
STATE_FOLDERS = tuple(state.lower() for state in STATES)


def folder(prefix: str) -> str:
    """Normalize the prefix to end in exactly one slash, or to an empty string for a ledger at the store's root."""
    return f"{prefix.rstrip('/')}/" if prefix.strip("/") else ""


def build_key(
    prefix: str, state: Column, granule_id: Column, source_id: Column, attempt: Column
) -> Column:
    values = (
        value_at(STATE_FOLDERS, position_in(STATES, state)),
        granule_ids.platform(granule_id),
        granule_ids.acquisition_date(granule_id),
        granule_id,
        source_id,
        attempt,
    )
    segments = (
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in zip(PARTITION_PATTERNS, values, strict=True)
    )
    return concat(lit(folder(prefix)), concat_ws("/", *segments), lit(".json"))


def is_attempt_file(key: Column) -> Column:
    return substring_index(key, "/", -1).rlike(r"^attempt=[0-9]+\.json\z")


def is_valid_record_key(prefix: str, key: Column) -> Column:
    """Check that the entire key matches the ledger layout, with a known state and an attempt that fits in an int."""
    patterns = {
        **PARTITION_PATTERNS,
        "state": f"(?:{'|'.join(STATE_FOLDERS)})",
        "attempt": ATTEMPT_PATTERN,
    }
    path_pattern = "/".join(f"{name}={pattern}" for name, pattern in patterns.items())
    return key.rlike(rf"^{re.escape(folder(prefix))}{path_pattern}\.json\z")


def slot(key: Column) -> dict[str, Column]:
    """Extract the state, ids and attempt from a key that passes `is_valid_record_key`."""

    def partition_value(name: str) -> Column:
        key_suffix = substring_index(
            key, "/", list(PARTITION_PATTERNS).index(name) - len(PARTITION_PATTERNS)
        )
        return substring_index(substring_index(key_suffix, "/", 1), "=", -1)

    return {
        "path_state": value_at(
            STATES, position_in(STATE_FOLDERS, partition_value("state"))
        ),
        "granule_id": partition_value("granule_id"),
        "source_granule_id": partition_value("source_granule_id"),
        "attempt": substring_index(partition_value("attempt"), ".", 1).try_cast("int"),
    }


def lenient_field_exprs(key_col: str) -> dict[str, str]:
    """Return expressions for best-effort field extraction from any key layout. A legacy layout calls the state `outcome`.

    The expressions are SQL strings over the column `key_col`, so they can also be used in a catalog view.
    """

    def first_match(partition: str, name_pattern: str | None = None) -> str:
        return f"nullif(regexp_extract({key_col}, r'{name_pattern or partition}=({PARTITION_PATTERNS[partition]})', 1), '')"

    date_expr = f"regexp_extract({first_match('acquisition_date')}, '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$', 0)"
    return {
        "outcome": first_match("state", "(?:outcome|state)"),
        "platform": first_match("platform"),
        "acquisition_date": f"timestamp_seconds(unix_date(try_cast({date_expr} AS date)) * 86400L)",
        "granule_id": first_match("granule_id"),
        "source_granule_id": first_match("source_granule_id"),
        "attempt": f"try_cast({first_match('attempt')} AS int)",
    }
