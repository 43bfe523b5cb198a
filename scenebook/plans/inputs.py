"""Cleaned input tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from scenebook.operators import landings, ledger, puts, queues, runs, stored_ledger
from scenebook.settings import DEFAULT_SETTINGS, Settings
from scenebook.sources.tables import read_table


class InputTables:
    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self.data_dir, name)

    def landed_granules(self) -> DataFrame:
        return landings.landed(
            landings.parse_messages(
                self.table("landing_messages"), self.settings.product
            )
        )

    def valid_puts(self) -> DataFrame:
        return puts.valid(self.table("ledger_puts"))

    def current_ledger(self) -> DataFrame:
        return ledger.build_current_records(self.valid_puts())

    def stored_records(self) -> DataFrame:
        return stored_ledger.to_ledger_table(
            self.table("ledger_objects"), self.settings.log_prefix
        )

    def finished_jobs(self) -> DataFrame:
        return runs.finished_jobs(self.table("job_events"), self.settings)

    def readable_messages(self, queue: str) -> DataFrame:
        return queues.readable(queues.examine(self.table(queue)))
