"""Models that predict a job's failure probability and runtime.

Both are linear in the job type, log item size and a few flags, all of which are known at queue
time. Spark ML fits them in a few passes. Each model is fully described by its weights, so it is
saved as a weights table and applied with a join.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.analytics.jobs import (
    latest_event_value,
    get_job_events,
    event_time_if_state,
)
from lakepipe.errors import LakepipeError
from lakepipe.frames import (
    create_local_frame,
    materialize_lookup,
    materialize_with_metrics,
)
from lakepipe.functions.text import contains_any, null_to_empty
from lakepipe.functions.times import TimestampLike, timestamp_literal
from lakepipe.sinks.table import Table

log = logging.getLogger(__name__)

TYPICAL_ITEM_BYTES = 1e7
REGULARIZATION = 0.005
# Scores are clipped to this magnitude so that exp(score) stays positive and finite.
_MAX_SCORE = 30.0
_JOB_FIELDS = {"jobType": "string", "objSize": "bigint", "isRunNow": "boolean"}
_CATEGORICAL_FEATURES = ("type", "run_now", "sized")
_NO_LIMIT = 2**31 - 1


def get_model_events(lines: DataFrame) -> DataFrame:
    """Return job events with the columns that the models require."""
    return get_job_events(lines, **_JOB_FIELDS).select(
        "job_luid", "eventTime", "eventState", *_JOB_FIELDS
    )


def _feature_aggregates() -> list[Column]:
    """Return per-job aggregates for ``traits`` (categorical features as name=value tokens) and ``log_size``."""
    # Sizes of 0 and 1 are placeholders, or booleans that were sent in place of a size.
    size = F.max(F.when(F.col("objSize") > 1, F.col("objSize")))
    features = dict(
        zip(
            _CATEGORICAL_FEATURES,
            (F.max("jobType"), F.max("isRunNow"), size.isNotNull()),
        )
    )
    tokens = (
        F.concat(F.lit(f"{name}="), null_to_empty(value.cast("string")))
        for name, value in features.items()
    )
    return [
        F.array(*tokens).alias("traits"),
        F.coalesce(F.ln(size / TYPICAL_ITEM_BYTES), F.lit(0.0)).alias("log_size"),
    ]


def failure_examples(events: DataFrame) -> DataFrame:
    """Build one example per job with its features, ``ended_at`` and ``failed`` (null until it fails or succeeds)."""
    failed = F.when(contains_any("eventState", "failed"), True).when(
        contains_any("eventState", "succe"), False
    )
    jobs = events.groupBy("job_luid")
    examples = jobs.agg(
        latest_event_value(failed).alias("failed"),
        F.max("eventTime").alias("ended_at"),
        *_feature_aggregates(),
    )
    return examples.withColumn("label", F.col("failed").cast("double"))


def runtime_examples(events: DataFrame) -> DataFrame:
    """Build one example per job with its features, ``ended_at`` and ``actual_seconds`` (null unless it succeeded)."""
    start = F.min(event_time_if_state("started"))
    end = F.max(event_time_if_state("succe"))
    seconds = F.when(end > start, (F.unix_micros(end) - F.unix_micros(start)) / 1e6)
    jobs = events.groupBy("job_luid")
    examples = jobs.agg(
        seconds.alias("actual_seconds"), end.alias("ended_at"), *_feature_aggregates()
    )
    return examples.withColumn("label", F.ln("actual_seconds"))


@dataclass(frozen=True)
class ModelWeights:
    """Coefficients of a fitted model. Categories unseen during training contribute zero to the score."""

    intercept: float
    log_size: float = 0.0
    traits: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class JobModel:
    """Training, prediction and evaluation spec for one ``output`` column. Uses ``prior`` without training data."""

    output: str
    examples: Callable[[DataFrame], DataFrame]
    learner: Callable[..., Estimator]
    from_score: Callable[[Column], Column]
    prior: ModelWeights
    quality_name: str
    quality: Callable[[DataFrame], float]


FAILURE = JobModel(
    output="risk",
    examples=failure_examples,
    learner=LogisticRegression,
    from_score=lambda score: 1 / (1 + F.exp(-score)),
    prior=ModelWeights(0.0),
    quality_name="area under the ROC curve",
    quality=lambda scored: BinaryClassificationEvaluator(
        rawPredictionCol="risk"
    ).evaluate(scored),
)
RUNTIME = JobModel(
    output="predicted_seconds",
    examples=runtime_examples,
    learner=LinearRegression,
    from_score=F.exp,
    prior=ModelWeights(math.log(60)),
    quality_name="mean absolute log error",
    quality=lambda scored: scored.agg(
        F.avg(F.abs(F.ln("predicted_seconds") - F.col("label")))
    ).first()[0],
)


class BacktestResult(NamedTuple):
    """Predictions for the held-out jobs and the evaluation metric, which is None if the test set is empty."""

    scored: DataFrame
    quality: float | None


def fit(spec: JobModel, examples: DataFrame) -> ModelWeights:
    """Fit the model on labelled examples and return its weights. The input is scanned several times."""
    encoder = CountVectorizer(
        inputCol="traits", outputCol="flags", binary=True, vocabSize=_NO_LIMIT
    ).fit(examples)
    assembler = VectorAssembler(inputCols=["flags", "log_size"], outputCol="features")
    model = spec.learner(regParam=REGULARIZATION, tol=1e-4).fit(
        assembler.transform(encoder.transform(examples))
    )
    *category_weights, size_weight = model.coefficients.toArray().tolist()
    intercept = max(-_MAX_SCORE, min(model.intercept, _MAX_SCORE))
    return ModelWeights(
        intercept,
        size_weight,
        dict(sorted(zip(encoder.vocabulary, category_weights, strict=True))),
    )


def train(spec: JobModel, events: DataFrame, path: str) -> None:
    """Train on jobs from :func:`get_model_events` with a known outcome, and save the model under ``path``."""
    examples, counts = materialize_with_metrics(
        spec.examples(events).dropna(subset=["label"]),
        "job-examples",
        jobs=F.count("*"),
    )
    _fit_and_save(spec, examples, counts["jobs"], path)


def train_and_test(
    spec: JobModel, lines: DataFrame, split_time: TimestampLike, path: str
) -> BacktestResult:
    """Train on jobs that ended before ``split_time``, save the model under ``path``, and evaluate on the rest."""
    is_train = F.col("ended_at") < timestamp_literal(split_time)
    labelled = spec.examples(get_model_events(lines)).dropna(subset=["label"])
    jobs, counts = materialize_with_metrics(
        labelled,
        "job-examples",
        past=F.count_if(is_train),
        held_out=F.count_if(~is_train),
    )
    _fit_and_save(spec, jobs.filter(is_train), counts["past"], path)
    scored = predict(spec, jobs.filter(~is_train), path)
    metric = spec.quality(scored) if counts["held_out"] else None
    log.info(
        "%s on %d held-out jobs: %s = %s",
        spec.output,
        counts["held_out"],
        spec.quality_name,
        metric,
    )
    return BacktestResult(scored, metric)


def predict(spec: JobModel, jobs: DataFrame, path: str) -> DataFrame:
    """Add predictions from the model saved under ``path``. ``jobs`` must already have the feature columns."""
    table = _model_table(jobs.sparkSession, spec, path)
    if not table.exists():
        raise LakepipeError(f"there is no model of {spec.output} at {path}")
    coefficients = table.version().properties
    weights = materialize_lookup(table.read(), "weights")
    scored = jobs.withColumn(
        "score",
        coefficients["intercept"] + coefficients["log_size"] * F.col("log_size"),
    )
    for index in range(len(_CATEGORICAL_FEATURES)):
        with_weight = scored.withColumn("trait", F.col("traits")[index]).join(
            weights, "trait", "left"
        )
        scored = with_weight.withColumn(
            "score", F.col("score") + F.zeroifnull("weight")
        ).drop("trait", "weight")
    clipped_score = F.least(F.greatest("score", F.lit(-_MAX_SCORE)), F.lit(_MAX_SCORE))
    return scored.withColumn(spec.output, spec.from_score(clipped_score)).drop("score")


def get_queued_jobs(events: DataFrame, since: TimestampLike | None = None) -> DataFrame:
    """Return jobs first queued at or after ``since``, if given, with their features as of ``queued_at``.

    ``events`` is scanned twice.
    """
    queued = events.groupBy("job_luid").agg(
        F.min(event_time_if_state("queued")).alias("queued_at")
    )
    queued = (
        queued
        if since is None
        else queued.filter(F.col("queued_at") >= timestamp_literal(since))
    )
    as_of_events = events.join(materialize_lookup(queued, "queued"), "job_luid").filter(
        F.col("eventTime") <= F.col("queued_at")
    )
    return as_of_events.groupBy("job_luid", "queued_at").agg(*_feature_aggregates())


def _fit_and_save(
    spec: JobModel, examples: DataFrame, num_examples: int, path: str
) -> None:
    if not num_examples:
        log.warning(
            "there is no job to learn from, so %s is the same guess for all",
            spec.output,
        )
    weights = fit(spec, examples) if num_examples else spec.prior
    table = _model_table(examples.sparkSession, spec, path)
    weights_df = create_local_frame(
        table.spark, weights.traits.items(), "trait string, weight double"
    ).coalesce(1)
    table.commit_replace(
        table.stage(weights_df),
        {"intercept": weights.intercept, "log_size": weights.log_size},
    )


def _model_table(spark: SparkSession, spec: JobModel, path: str) -> Table:
    return Table(spark, f"{path}/{spec.output}")
