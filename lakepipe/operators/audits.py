"""Data quality checks for raw log files and list pages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.frames import union_all
from lakepipe.functions import paths
from lakepipe.functions.text import non_empty
from lakepipe.functions.times import parse_time
from lakepipe.sources.pages import PagedList, item_id, filter_entity_pages, with_items
from lakepipe.sources.records import (
    is_bad_line,
    is_record,
    line_digest,
    build_parse_schema,
    with_record,
)
from lakepipe.sources.rejects import build_reject_column


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return a narrow audit row per line. Records have a ``digest``, blank lines do not, and bad lines are rejected."""
    return with_record(lines, build_parse_schema({"eventTime": "timestamp"})).select(
        "path",
        F.when(is_record(), line_digest()).alias("digest"),
        (is_record() & parse_time(F.col("record.eventTime")).isNull()).alias(
            "is_untimed"
        ),
        build_reject_column(is_bad_line(), F.col("line"), F.col("line_no")),
    )


def audit_files(audited_lines: DataFrame, bad_lines: DataFrame) -> DataFrame:
    """Count records, blank lines, bad lines, records without a valid timestamp and duplicates per file."""
    valid_stats = audited_lines.groupBy("path").agg(
        F.count("digest").alias("record_count"),
        F.count_if(F.col("digest").isNull()).alias("blank_count"),
        F.count_if("is_untimed").alias("untimed_count"),
        (F.count("digest") - F.count_distinct("digest")).alias("repeat_count"),
    )
    bad_stats = bad_lines.groupBy("path").agg(
        F.count("*").alias("bad_count"), F.min("line_no").alias("first_bad_line")
    )
    count_cols = ["record_count", "blank_count", "bad_count"]
    file_stats = valid_stats.join(bad_stats, "path", "full").fillna(
        0, [*count_cols, "untimed_count", "repeat_count"]
    )
    line_count = (
        F.col("record_count") + F.col("blank_count") + F.col("bad_count")
    ).alias("line_count")
    return file_stats.select(
        "path",
        line_count,
        *count_cols,
        "first_bad_line",
        "untimed_count",
        "repeat_count",
    )


def audit_pulls(pages: DataFrame, entities: Iterable[PagedList]) -> DataFrame:
    """Count unreadable and empty pages, items and distinct ids per list and pull, and flag the pull to be loaded."""

    def explode_item_ids(entity: PagedList) -> DataFrame:
        parsed = with_items(
            filter_entity_pages(pages, entity),
            entity,
            build_parse_schema(dict.fromkeys(entity.id_keys, "string")),
        )
        ids = F.transform("items", lambda item: item_id(entity, item))
        return parsed.select(
            F.lit(entity.name).alias("entity"),
            "pulled",
            "is_readable",
            F.posexplode_outer(ids).alias("place", "id"),
        )

    # A page without items yields one row with a null place, so every page has exactly one row where place is 0 or null.
    has_no_items = F.col("place").isNull()
    pull_stats = (
        union_all(map(explode_item_ids, entities))
        .groupBy("entity", "pulled")
        .agg(
            F.count_if(has_no_items | (F.col("place") == 0)).alias("page_count"),
            F.count_if(~F.col("is_readable")).alias("bad_pages"),
            F.count_if(F.col("is_readable") & has_no_items).alias("empty_pages"),
            F.count("id").alias("item_count"),
            F.count_distinct(non_empty("id")).alias("distinct_ids"),
            F.count_if(F.col("id") == "").alias("items_without_id"),
        )
    )
    is_newest = F.col("pulled") == F.max("pulled").over(Window.partitionBy("entity"))
    return pull_stats.select(
        "entity",
        "pulled",
        paths.parse_pull_time("pulled").alias("pull_time"),
        is_newest.alias("is_newest"),
        *pull_stats.drop("entity", "pulled").columns,
    )
