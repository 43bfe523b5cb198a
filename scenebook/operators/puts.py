"""Build and validate puts. A put is a request to write one ledger record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from scenebook.functions import granule_ids
from scenebook.states import PAIR_KEY, STATES

# Sort keys for applying a pair's puts: one for the put table, and one for the log that the jobs append to.
PUT_ORDER = ("put_at", "put_id")
LOG_ORDER = ("put_at", "origin", "origin_id")

# The jobs that write puts, sorted by name to match `LOG_ORDER`.
ORIGINS = ("intake", "monitor", "promotion", "recovery")
HASH_BITS = 60


def _validation_rules() -> dict[str, Column]:
    return {
        "bad_granule_id": granule_ids.is_valid("granule_id"),
        "no_source": col("source_granule_id").isNotNull(),
        "bad_attempt": col("attempt") >= 0,
        "bad_state": col("state").isin(*STATES),
    }


def valid(puts: DataFrame) -> DataFrame:
    for rule in _validation_rules().values():
        puts = puts.filter(rule)
    return puts


def filter_invalid(puts: DataFrame) -> DataFrame:
    """Return the invalid puts, with the first failed validation rule as `reason`."""
    reason = coalesce(
        *(
            when(~rule.eqNullSafe(True), name)
            for name, rule in _validation_rules().items()
        )
    )
    return puts.withColumn("reason", reason).filter(col("reason").isNotNull())


def split_by_validity(puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    return valid(puts), filter_invalid(puts)


def build_log_entries(
    df: DataFrame,
    origin: str,
    *,
    origin_id: Column,
    put_at: Column,
    attempt: Column,
    state: Column,
    job_info: Column
) -> DataFrame:
    """Convert rows with a pair key to put log entries. `origin` names the job, and `origin_id` the write's trigger.

    `put_id` is a hash, so it needs no counter and is stable across runs. Its high bits encode the origin's rank, so
    that `PUT_ORDER` and `LOG_ORDER` agree on which job comes first.
    """
    digest = pmod(xxhash64(origin_id, put_at, *PAIR_KEY), lit(1 << HASH_BITS))
    return df.select(
        (digest + (ORIGINS.index(origin) << HASH_BITS)).alias("put_id"),
        lit(origin).alias("origin"),
        origin_id.alias("origin_id"),
        put_at.alias("put_at"),
        *PAIR_KEY,
        attempt.alias("attempt"),
        state.alias("state"),
        job_info.cast("string").alias("job_info"),
    )
