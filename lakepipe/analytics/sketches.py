"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.functions.text import null_to_empty
from lakepipe.functions.values import is_string
from lakepipe.mappings.builtin import VIEW_REQUEST
from lakepipe.operators.discovery import explode_fields
from lakepipe.sources.records import (
    ALL_AS_JSON,
    event_type,
    filter_by_type,
    read_records,
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def _hll_sketch(column: Column | str) -> Column:
    # Hash first so that empty strings are counted; hll_sketch_agg would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)


def build_daily_user_sketches(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of active ``users`` per ``site_luid`` and ``event_day``."""
    return (
        read_records(
            lines.filter(F.col("site_luid").isNotNull()),
            eventTime="timestamp",
            actorUserLuid="string",
        )
        .filter(F.col("eventTime").isNotNull() & (F.col("actorUserLuid") != ""))
        .groupBy("site_luid", F.to_date("eventTime").alias("event_day"))
        .agg(_hll_sketch("actorUserLuid").alias("users"))
    )


def estimate_active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window active users from the output of :func:`build_daily_user_sketches`.

    The window spans ``days`` days, up to and including each day. Rows with a null ``site_luid`` cover all sites.
    """
    all_sites = sketches.groupBy("event_day").agg(
        F.hll_union_agg("users").alias("users")
    )
    daily = sketches.unionByName(all_sites, allowMissingColumns=True)
    exploded = daily.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    estimates = exploded.groupBy(
        "site_luid", F.date_add("event_day", F.col("ahead")).alias("event_day")
    ).agg(
        F.max(F.when(F.col("ahead") == 0, F.hll_sketch_estimate("users"))).alias(
            "daily_users"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("trailing_users"),
    )
    clamped_trailing_users = F.greatest("trailing_users", "daily_users")
    return estimates.filter(F.col("daily_users").isNotNull()).withColumn(
        "trailing_users", clamped_trailing_users
    )


def estimate_request_latency(
    lines: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute view request counts and approximate latency percentiles per day and endpoint."""
    quantiles = F.percentile_approx(
        "duration", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    return (
        read_records(
            filter_by_type(lines, VIEW_REQUEST),
            eventTime="timestamp",
            endpointName="string",
            duration="bigint",
        )
        .filter(F.col("eventTime").isNotNull() & (F.col("duration") >= 0))
        .groupBy(
            F.to_date("eventTime").alias("event_day"),
            null_to_empty("endpointName").alias("endpoint"),
        )
        .agg(
            F.count("*").alias("requests"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def estimate_field_cardinality(lines: DataFrame) -> DataFrame:
    """Count string values and estimate their cardinality per event type and field."""
    values = explode_fields(lines, event_type().alias("event_type"), shape=ALL_AS_JSON)
    return (
        values.filter(is_string(F.col("value")))
        .groupBy("event_type", "field_name")
        .agg(
            F.count("*").alias("string_values"),
            F.hll_sketch_estimate(_hll_sketch(F.col("value").cast("string"))).alias(
                "distinct_values"
            ),
        )
    )
