import inspect
from datetime import UTC, datetime

from scenebook import Settings, catalog, cli
from tests import builders as make
from tests.support import values, write_tables


def parse_job_arguments(*argv):
    return cli.get_job_arguments(cli.build_parser().parse_args(argv))


def test_every_job_has_a_command_with_matching_defaults():
    for name, job in catalog.jobs().items():
        defaults = {
            key: parameter.default
            for key, parameter in list(inspect.signature(job).parameters.items())[2:]
        }
        assert parse_job_arguments(name, "tables") == defaults


def test_parses_flags_into_typed_arguments():
    job_args = parse_job_arguments(
        "dead_letter_redrive",
        "tables",
        "--now",
        "2025-05-01T00:00Z",
        "--debug-bucket",
        "x",
        "--max-active-jobs",
        "3",
    )
    assert job_args["now"] == datetime(2025, 5, 1, tzinfo=UTC)
    assert job_args["settings"] == Settings(debug_bucket="x", max_active_jobs=3)


def test_runs_job_and_saves_result(spark, data, out):
    data_dir = write_tables(data, queue_jobs=make.batch_job_rows(15))
    cli.main(
        [
            "active_jobs_below_threshold",
            data_dir,
            "--thresholds",
            "15",
            "16",
            "--save",
            out,
        ],
        spark,
    )
    assert values(spark.read.parquet(out), "threshold", "below") == [
        (15, False),
        (16, True),
    ]
