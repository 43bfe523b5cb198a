"""Test the models on held-out jobs and on histories with known causes. All status reasons are synthetic."""

import math
from itertools import combinations
from random import Random
from statistics import fmean, median

import pytest

from scenebook.plans import learning
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import SnapshotTable
from tests import builders as make
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import rows, run_reference_sql, values, write_tables


def read_model_metrics(spark, output_dir, model_name):
    [metrics] = rows(
        SnapshotTable(Folder(spark, output_dir) / model_name / "quality").read()
    )
    return metrics


def test_risk_model_ranks_held_out_jobs_and_is_calibrated(spark, test_data, out):
    data_dir = str(test_data / "sf0.1")
    scored = rows(learning.failure_risk_model(spark, data_dir, out))
    held_out = [
        job
        for job in run_reference_sql(data_dir, "job_runs")
        if job["event_time"] >= learning.TRAINING_CUTOFF
    ]
    labels = sorted(
        (job["job_id"], job["state"] == "FAILURE_NONRETRYABLE") for job in held_out
    )
    assert sorted((job["job_id"], job["failed"]) for job in scored) == labels

    positive_scores, negative_scores = (
        [job["risk"] for job in scored if job["failed"] == label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.75
    assert fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(scored), abs=0.03
    )
    assert read_model_metrics(spark, out, "failure_risk")["auc"] == pytest.approx(auc)


def test_runtime_model_beats_median_baseline_on_held_out_jobs(spark, test_data, out):
    data_dir = str(test_data / "sf0.01")
    timed_jobs = [
        job
        for job in run_reference_sql(data_dir, "job_runs")
        if job["state"] == "SUCCESS" and job["run_ms"] is not None
    ]
    training_runtimes = [
        job["run_ms"]
        for job in timed_jobs
        if job["event_time"] < learning.TRAINING_CUTOFF
    ]
    scored = rows(learning.runtime_model(spark, data_dir, out))
    assert len(scored) == len(timed_jobs) - len(training_runtimes)

    mae = fmean(abs(job["predicted_ms"] - job["run_ms"]) for job in scored)
    assert mae <= 0.6 * fmean(
        abs(median(training_runtimes) - job["run_ms"]) for job in scored
    )
    assert read_model_metrics(spark, out, "runtime")["mae_ms"] == pytest.approx(mae)


MODEL_CASES = [
    (learning.failure_risk_model, "risk", 1),
    (learning.runtime_model, "predicted_ms", math.inf),
]


@pytest.mark.parametrize(("model", "column", "limit"), MODEL_CASES)
def test_edge_case_jobs_are_scored_without_target_leakage(
    spark, tmp_path, model, column, limit
):
    tables = EdgeCaseTableGenerator(seed=4).tables()
    before = dict(
        values(
            model(spark, write_tables(tmp_path / "before", **tables)), "job_id", column
        )
    )
    assert before
    assert all(0 <= prediction < limit for prediction in before.values())

    for event in tables["job_events"]:
        detail = event["detail"]
        if detail and event["event_time"] >= learning.TRAINING_CUTOFF:
            detail |= {"startedAt": 0, "stoppedAt": 5}
            detail["container"]["exitCode"] = 0
    after = dict(
        values(
            model(spark, write_tables(tmp_path / "after", **tables)), "job_id", column
        )
    )
    assert {job_id: after[job_id] for job_id in before} == pytest.approx(before)


@pytest.mark.parametrize(("model", "column", "limit"), MODEL_CASES)
def test_model_predicts_without_training_data(spark, data, model, column, limit):
    tables = write_tables(
        data,
        job_events=[make.event("new", minute=20_000, startedAt=0, stoppedAt=9)],
        landing_messages=[],
    )
    [prediction] = values(model(spark, tables), column)
    assert 0 < prediction < limit


def test_clusters_match_known_failure_causes(spark, data):
    reasons_by_cause = {
        "upload": [
            f"Upload of {layer} layer was refused after {n} tries"
            for n, layer in enumerate(["mask", "angle", "雲"])
        ],
        "disk": ["Scratch disk full, 5 kB left", "SCRATCH  DISK FULL, 77 KB LEFT "],
        "trace": [
            "Fault\n" + "\tat step 1\n" * line_count + "in the shadow pass"
            for line_count in (1, 3000)
        ],
        "other trace": [
            "Fault\n" + "\tat step 1\n" * 3000 + "while reading corrupt angle grids"
        ],
        "silent": [None, "", "404"],
    }
    events = [
        make.event(f"{cause}/{n}", 1, statusReason=reason)
        for cause, reasons in reasons_by_cause.items()
        for n, reason in enumerate(reasons)
    ]
    clustered = rows(
        learning.failure_reason_clusters(
            spark, write_tables(data, job_events=[*events, make.event("fine")])
        )
    )

    clusters = {
        (
            job["job_id"].removeprefix("job-").split("/")[0],
            job["cause_id"],
            job["cause_jobs"],
        )
        for job in clustered
    }
    assert len(clustered) == len(events)
    assert sorted((cause, job_count) for cause, _, job_count in clusters) == sorted(
        (cause, len(reasons)) for cause, reasons in reasons_by_cause.items()
    )
    assert len({cause_id for _, cause_id, _ in clusters}) == len(reasons_by_cause)


def test_flags_injected_anomalies_but_not_daily_peak(spark, data):
    rng = Random(1)
    failure_spike_hour = 50
    outage_hour = 108
    landing_spike_hour = 77
    events, receipts = [], []
    for hour in range(8 * 24):
        for i in range(12):
            failed = rng.random() < (0.9 if hour == failure_spike_hour else 0.1)
            events.append(make.event(f"e{hour}/{i}", int(failed), hour * 60 + i))
        landing_count = {outage_hour: 0, landing_spike_hour: 70}.get(
            hour, 45 if hour % 24 == 12 else rng.randint(12, 18)
        )
        receipts += [
            make.landing(hour * 100 + i, "T18TYN", minute=hour * 60)
            for i in range(landing_count)
        ]

    scored_df = learning.failure_anomalies(
        spark, write_tables(data, job_events=events, landing_messages=receipts)
    )
    assert values(
        scored_df.filter("anomalous and scope = 'zone'"),
        "metric",
        "value",
        "hour_start",
    ) == [
        ("failures", "18", make.at(failure_spike_hour * 60)),
        ("landings", "18", make.at(landing_spike_hour * 60)),
        ("landings", "18", make.at(outage_hour * 60)),
    ]


def test_flags_full_day_and_ongoing_outages(spark, data):
    outage_hours = [*range(3 * 24, 4 * 24), *range(7 * 24 + 20, 9 * 24)]
    active_hours = [hour for hour in range(9 * 24) if hour not in outage_hours]
    receipts = [
        make.landing(hour * 100 + n, "T18TYN", minute=hour * 60)
        for hour in active_hours
        for n in range(20)
    ]
    tables = write_tables(data, job_events=[], landing_messages=receipts)
    scored_df = learning.failure_anomalies(
        spark, tables, last_day=make.at(8 * 1440).date()
    )
    assert values(scored_df.filter("anomalous and scope = 'all'"), "hour_start") == [
        make.at(hour * 60) for hour in outage_hours
    ]


def test_clusters_match_connected_components_of_pairwise_jaccard_graph(
    spark, data, small_slices, monkeypatch
):
    monkeypatch.setattr("scenebook.models.failure_causes.FORMS_PER_BLOCK", 10)
    rng = Random(2)

    def make_token_set():
        rare_tokens = [
            "".join(rng.choices("ghijklmnop", k=9)) for _ in range(rng.randrange(3))
        ]
        return frozenset(
            rng.sample("ghijklmnopqrstuvw", rng.randint(1, 7)) + rare_tokens
        )

    token_sets = [make_token_set() for _ in range(300)] + [
        frozenset(["xx", "yy", "zz", token]) for token in ("xy", "yz")
    ]
    components = {n: frozenset([n]) for n in range(len(token_sets))}
    for (m, a), (n, b) in combinations(enumerate(token_sets), 2):
        if len(a & b) / len(a | b) >= 0.6:
            components |= dict.fromkeys(
                components[m] | components[n], components[m] | components[n]
            )

    events = [
        make.event(str(n), 1, statusReason=" ".join(tokens))
        for n, tokens in enumerate(token_sets)
    ]
    clusters = {}
    for job in rows(
        learning.failure_reason_clusters(spark, write_tables(data, job_events=events))
    ):
        clusters.setdefault(job["cause_id"], set()).add(
            int(job["job_id"].removeprefix("job-"))
        )
    assert set(map(frozenset, clusters.values())) == set(components.values())
