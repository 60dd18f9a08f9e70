"""Compare approximate aggregations with exact results, and evaluate models on held-out jobs."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from lakepipe import queries
from lakepipe.analytics import models
from lakepipe.errors import LakepipeError
from tests import plain
from tests.expected import JOBS
from tests.helpers import log_lines, rows, time

SPLIT_TIME = time("2026-10-02")


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, tables_named):
    return tables_named(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_users(spark, folder):
    users = defaultdict(set)
    for record in plain.tenant(folder).records():
        if (
            record.site_luid is not None
            and record.time
            and (user := plain.as_text(record.fields.get("actorUserLuid")))
        ):
            for site in (record.site_luid, None):
                users[site, record.time.date()].add(user)
    estimates = rows(queries.active_users_approx(spark, folder))
    assert len(estimates) == len(users) and {row[:2] for row in estimates} == set(users)
    for site, day, daily, weekly in estimates:
        assert is_close(daily, len(users[site, day]))
        assert is_close(
            weekly,
            len(
                set().union(
                    *(users[site, day - timedelta(days_ago)] for days_ago in range(7))
                )
            ),
        )


def test_request_latency(spark, folder):
    durations = defaultdict(list)
    for record in plain.tenant(folder).records("view_http_request"):
        duration = plain.as_integer(record.fields.get("duration"))
        if record.time and duration is not None and duration >= 0:
            durations[
                record.time.date(),
                plain.as_text(record.fields.get("endpointName")) or "",
            ].append(duration)
    for day, endpoint, request_count, *estimates in rows(
        queries.request_latency_approx(spark, folder)
    ):
        sorted_durations = sorted(durations.pop((day, endpoint)))
        assert request_count == len(sorted_durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_durations, estimate) + 1,
                bisect_right(sorted_durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * request_count) <= 0.005 * request_count + 1
                for rank in ranks
            )
    assert not durations


def test_field_cardinality(spark, folder):
    values_by_field = defaultdict(list)
    for record in plain.tenant(folder).records():
        for key, value in record.fields.items():
            if isinstance(value, str):
                values_by_field[record.type, key].append(value)
    for event_type, key, count, approx_distinct in rows(
        queries.field_cardinality_approx(spark, folder)
    ):
        values = values_by_field.pop((event_type, key))
        assert count == len(values) and is_close(approx_distinct, len(set(values)))
    assert not values_by_field


def job_states(folder):
    """Return the timestamp and lowercase state of each event, grouped by job ID."""
    jobs = defaultdict(list)
    for record in plain.tenant(folder).records(*JOBS):
        if record.time and (job := plain.as_text(record.fields.get("jobLuid"))):
            jobs[job.lower()].append(
                (
                    record.time,
                    (plain.as_text(record.fields.get("eventState")) or "").lower(),
                )
            )
    return jobs


def test_failure_model(spark, folder):
    test_labels, train_count = {}, 0
    for job, events in job_states(folder).items():
        end = max(events)[0]
        final_states = " ".join(state for ts, state in events if ts == end)
        if "failed" in final_states or "succe" in final_states:
            train_count += end < SPLIT_TIME
            if end >= SPLIT_TIME:
                test_labels[job] = "failed" in final_states
    predictions = rows(queries.job_failure_model(spark, folder))
    assert sorted(row[:2] for row in predictions) == sorted(test_labels.items())
    assert all(0 <= risk <= 1 for _, _, risk in predictions)
    if train_count >= 2_000:
        negative_scores = sorted(risk for _, failed, risk in predictions if not failed)
        auc_terms = [
            bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)
            for _, failed, risk in predictions
            if failed
        ]
        assert statistics.mean(auc_terms) / (2 * len(negative_scores)) >= 0.73


def test_runtime_model(spark, folder):
    train_runtimes, test_runtimes = {}, {}
    for job, events in job_states(folder).items():
        start = min((ts for ts, state in events if "started" in state), default=None)
        end = plain.greatest(ts for ts, state in events if "succe" in state)
        if start and end and end > start:
            (train_runtimes if end < SPLIT_TIME else test_runtimes)[job] = (
                end - start
            ).total_seconds()
    predictions = rows(queries.job_runtime_model(spark, folder))
    assert sorted(row[:2] for row in predictions) == sorted(test_runtimes.items())
    assert all(0 < predicted < math.inf for _, _, predicted in predictions)
    if len(train_runtimes) >= 200:
        median = statistics.median(train_runtimes.values())
        error = statistics.mean(
            abs(math.log(predicted / actual)) for _, actual, predicted in predictions
        )
        assert error <= 0.4 * statistics.mean(
            abs(math.log(median / actual)) for actual in test_runtimes.values()
        )


def test_queued_job_predictions_meet_accuracy_thresholds(spark, folder):
    jobs = job_states(folder)
    risks = {True: [], False: []}
    log_runtimes = {}
    queued_at = {
        job: min((ts for ts, state in events if "queued" in state), default=None)
        for job, events in jobs.items()
    }
    predictions = rows(queries.queued_job_scores(spark, folder))
    assert sorted(row[:2] for row in predictions) == sorted(
        (job, ts) for job, ts in queued_at.items() if ts and ts >= SPLIT_TIME
    )
    for job, _, risk, predicted in predictions:
        assert 0 <= risk <= 1 and 0 < predicted < math.inf
        final_states = " ".join(
            state for ts, state in jobs[job] if ts == max(jobs[job])[0]
        )
        if "failed" in final_states or "succe" in final_states:
            risks["failed" in final_states].append(risk)
        start = min((ts for ts, state in jobs[job] if "started" in state), default=None)
        if (
            start
            and (
                end := plain.greatest(ts for ts, state in jobs[job] if "succe" in state)
            )
            and end > start
        ):
            log_runtimes[job] = math.log((end - start).total_seconds()), math.log(
                predicted
            )
    if len(jobs) - len(predictions) >= 2_000:
        assert (
            statistics.mean(
                (pos > neg) + (pos == neg) / 2
                for pos in risks[True]
                for neg in risks[False]
            )
            >= 0.7
        )
        median = statistics.median(actual for actual, _ in log_runtimes.values())
        error = sum(
            abs(actual - predicted) for actual, predicted in log_runtimes.values()
        )
        assert error <= 0.5 * sum(
            abs(actual - median) for actual, _ in log_runtimes.values()
        )


def job_log(spark, *jobs):
    """Build a DataFrame of log lines from (job ID, job type, {state: minute}) tuples."""
    events = [
        {
            "jobLuid": job,
            "jobType": job_type,
            "eventState": state,
            "eventTime": f"2026-09-25T10:{minute:02}Z",
        }
        for job, job_type, states in jobs
        for state, minute in states.items()
    ]
    return log_lines(spark, {"eventType=background_job/a.txt": events})


def score_jobs(kind, lines_df, model_path):
    return models.predict(
        kind, models.get_queued_jobs(models.get_model_events(lines_df)), model_path
    ).select("job_luid", kind.output)


@pytest.mark.parametrize("kind", [models.FAILURE, models.RUNTIME])
def test_every_job_type_gets_a_weight(spark, kind):
    train_df = spark.range(0, 5_000, 1, 1).selectExpr(
        "array(string(id)) traits", "0d log_size", "id % 2d label"
    )
    weights = models.fit(kind, train_df).traits
    assert len(weights) == 5_000 and all(
        (weight > 0) == int(feature) % 2 for feature, weight in weights.items()
    )


def test_saved_model_scores_newly_queued_jobs(spark, tmp_path):
    quick_jobs = [(f"q{i}", "Quick", {"Started": 0, "Success": 1}) for i in range(5)]
    slow_jobs = [(f"s{i}", "Slow", {"Started": 0, "Success": 25}) for i in range(5)]
    models.train_and_test(
        models.RUNTIME,
        job_log(spark, *quick_jobs, *slow_jobs),
        SPLIT_TIME,
        str(tmp_path),
    )
    queued_df = job_log(
        spark,
        *(
            (job_type, job_type, {"Queued": 0})
            for job_type in ("Quick", "Slow", "Unheard")
        ),
    )
    predicted_seconds = dict(rows(score_jobs(models.RUNTIME, queued_df, str(tmp_path))))
    assert predicted_seconds == pytest.approx(
        {"quick": 60, "slow": 1500, "unheard": 300}, rel=0.05
    )
    with pytest.raises(LakepipeError, match="no model of risk"):
        score_jobs(models.FAILURE, queued_df, str(tmp_path))


@pytest.mark.parametrize("split", ["2026-01-01", SPLIT_TIME])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, split):
    lines_df = job_log(
        spark,
        *((job, "Quick", {"Queued": 0, "Started": 0, "Success": 1}) for job in "ab"),
    )
    for kind in (models.FAILURE, models.RUNTIME):
        models.train_and_test(kind, lines_df, split, str(tmp_path))
    assert all(
        0 <= risk <= 0.5
        for _, risk in rows(score_jobs(models.FAILURE, lines_df, str(tmp_path)))
    )
    assert dict(
        rows(score_jobs(models.RUNTIME, lines_df, str(tmp_path)))
    ) == pytest.approx({"a": 60, "b": 60})
