"""Ledger record states and batch job statuses."""

SUCCESS = "SUCCESS"
FAILURE_RETRYABLE = "FAILURE_RETRYABLE"
FAILURE_NONRETRYABLE = "FAILURE_NONRETRYABLE"
AWAITING = "AWAITING"
SUBMITTED = "SUBMITTED"

# All states, in order of lookup precedence.
STATES = (SUCCESS, FAILURE_RETRYABLE, FAILURE_NONRETRYABLE, AWAITING, SUBMITTED)
FAILURES = (FAILURE_RETRYABLE, FAILURE_NONRETRYABLE)
OUTCOMES = (SUCCESS, *FAILURES)

# Intake decision for a granule that is ready when no slot is free. Never written to the ledger.
DEFERRED = "DEFERRED"

# Batch service job statuses, in lifecycle order.
ACTIVE_STATUSES = ("SUBMITTED", "PENDING", "RUNNABLE", "STARTING", "RUNNING")
FINAL_STATUSES = ("FAILED", "SUCCEEDED")
STATUSES = ACTIVE_STATUSES + FINAL_STATUSES

# The ledger stores one history per `PAIR_KEY` and at most one record per `SLOT_KEY`.
PAIR_KEY = ("granule_id", "source_granule_id")
ATTEMPT = (*PAIR_KEY, "attempt")
SLOT_KEY = (*PAIR_KEY, "path_state", "attempt")
