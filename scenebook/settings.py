"""Deployment-specific settings."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

# Defaults for the reports' time arguments. Reports never read the system clock, so reruns are deterministic.
REPORT_TIME = datetime(2025, 4, 1, tzinfo=UTC)
LAST_REPORT_DAY = date(2025, 3, 31)
INVENTORY_TIME = datetime(2025, 2, 1, 1, tzinfo=UTC)

# Retention period for queue messages and for inventory reports in the object store.
RETENTION_DAYS = 14


@dataclass(frozen=True)
class Settings:
    """Resource names and limits for a deployment."""

    job_queue: str = "scene-main"
    job_definition: str = "cloud-mask"
    max_active_jobs: int = 10_000
    output_bucket: str = "scene-output"
    debug_bucket: str | None = None
    product: str = "SCN"
    ledger_bucket: str = "scene-ledger"
    log_prefix: str = "logs/"

    @property
    def retry_bucket(self) -> str:
        """The bucket that resubmitted jobs write to: the debug bucket if set, otherwise the output bucket."""
        return self.debug_bucket or self.output_bucket


DEFAULT_SETTINGS = Settings()
