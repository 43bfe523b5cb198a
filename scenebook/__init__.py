"""Job tracking for satellite-scene processing on Spark: intake, monitoring, retries and a ledger of attempts."""

from scenebook.session import build_session
from scenebook.settings import Settings

__all__ = ["Settings", "build_session"]
