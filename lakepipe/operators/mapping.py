"""Apply a mapping to log lines with a single scan and parse, regardless of the number of inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from lakepipe.frames import materialize_lookup
from lakepipe.functions import paths
from lakepipe.functions.times import format_iso_column
from lakepipe.functions.values import (
    is_parsed_from_text,
    get_nested_field,
    read_text,
    read_value,
)
from lakepipe.mappings import EventMapping, Field, FilePattern
from lakepipe.operators.discovery import discover_columns, sample_first_records
from lakepipe.operators.selection import latest_per_type
from lakepipe.sources.records import is_bad_line, is_record, with_record
from lakepipe.sources.rejects import build_reject_column


class MappedLines:
    """Log lines filtered and parsed according to a mapping.

    ``parsed`` contains the original columns plus ``input_no`` and ``record``, with one row per line
    and matching input. ``mapping`` declares all output columns, including any found by schema discovery.
    ``paths`` contains the distinct paths of the selected files.
    """

    def __init__(self, lines: DataFrame, mapping: EventMapping) -> None:
        selected_df = _select_lines(lines, mapping)
        self.mapping = (
            _with_discovered_columns(selected_df, mapping)
            if mapping.discover
            else mapping
        )
        self._shape = _record_schema(self.mapping)
        self.parsed = with_record(selected_df, self._shape)
        self.paths = selected_df.select("path").distinct()

    def observe(self, observation: Observation, *metrics: Column) -> None:
        """Register aggregate metrics on ``parsed``, to be collected when an action runs."""
        self.parsed = self.parsed.observe(observation, *metrics)

    def rows(self, *passthrough_cols: Column | str) -> DataFrame:
        """Return one row per record, with ``passthrough_cols`` followed by the mapped columns."""
        return self.parsed.filter(is_record()).select(
            *passthrough_cols, *self.columns()
        )

    def rows_and_rejects(self, *passthrough_cols: Column | str) -> DataFrame:
        """Return :meth:`rows` plus a rejected row for each malformed line."""
        reject_col = build_reject_column(
            ~is_record(), F.col("line"), F.col("line_no"), beside=self.mapping.columns
        )
        return self.parsed.filter(is_record() | is_bad_line()).select(
            *passthrough_cols, *self.columns(), reject_col
        )

    def columns(self) -> list[Column]:
        exprs = {
            name: self._column(name, sql_type)
            for name, sql_type in self.mapping.columns.items()
        }
        if self.mapping.snapshot_time_field:
            exprs[self.mapping.snapshot_time_field] = format_iso_column(
                paths.folder_hour("path")
            )
        return [expr.alias(name) for name, expr in exprs.items()]

    def is_sent(self, field: Field) -> Column:
        """Check whether the field's source value is non-null, even if it cannot be parsed."""
        if not field.keys:
            return F.lit(field.is_file_type)
        value = self._source(field)
        return (
            value.isNotNull()
            if self._is_text(field)
            else value.isNotNull() & ~F.is_variant_null(value)
        )

    def _source(self, field: Field) -> Column:
        return get_nested_field(F.col("record")[field.keys[0]], field.keys[1:])

    def _is_text(self, field: Field) -> bool:
        return self._shape[field.keys[0]].dataType == StringType()

    def _read(self, field: Field) -> Column:
        sql_type = self._written_type(field.type)
        if field.is_file_type:
            fallback_types = F.array(
                *(F.lit(source.event_type or "") for source in self.mapping.inputs)
            )
            key = self.mapping.type_field
            path_type = (
                paths.file_type("path")
                if key in paths.TYPE_KEYS
                else paths.partition_value("path", key)
            )
            return read_text(
                F.coalesce(path_type, fallback_types[F.col("input_no")]), sql_type
            )
        if not field.keys:
            return F.lit(None).cast(sql_type)
        return (read_text if self._is_text(field) else read_value)(
            self._source(field), sql_type
        )

    def _column(self, name: str, sql_type: str) -> Column:
        inputs_by_field = self.mapping.fields_by_column[name]
        if [len(indices) for indices in inputs_by_field.values()] == [
            len(self.mapping.inputs)
        ]:
            return self._read(*inputs_by_field)
        sql_type = self._written_type(sql_type)
        cases = (
            F.when(_from_inputs(indices), self._read(field).cast(sql_type))
            for field, indices in inputs_by_field.items()
        )
        return F.coalesce(*cases, F.lit(None).cast(sql_type))

    def _written_type(self, sql_type: str) -> str:
        """Return the output type. For CSV, timestamps stay strings to preserve their source format."""
        return (
            "string"
            if sql_type == "timestamp" and self.mapping.format == "csv"
            else sql_type
        )


def map_events(
    lines: DataFrame, mapping: EventMapping, *passthrough_cols: Column | str
) -> DataFrame:
    """Apply the mapping and return a lazy DataFrame. Blank and malformed lines are dropped."""
    return MappedLines(lines, mapping).rows(*passthrough_cols)


def selected_files(files_df: DataFrame, mapping: EventMapping) -> DataFrame:
    """Filter the listing to the files the mapping reads, to avoid opening the others."""
    return _select_lines(files_df, mapping).select(files_df.columns).distinct()


def _from_inputs(input_indices: Sequence[int]) -> Column:
    return F.col("input_no").isin(list(input_indices))


def _select_lines(lines: DataFrame, mapping: EventMapping) -> DataFrame:
    if len(mapping.inputs) == 1:
        selected_df = lines.filter(mapping.inputs[0].matches("path")).withColumn(
            "input_no", F.lit(0)
        )
    else:
        candidates_df = lines.filter(
            paths.might_contain("path", (source.clue for source in mapping.inputs))
        )
        selected_df = candidates_df.withColumn(
            "input_no", F.explode(_matching_inputs(mapping))
        )
    if mapping.select == "all":
        return selected_df
    latest_df = latest_per_type(
        selected_df.select("path", "input_no").distinct(), "input_no"
    )
    return selected_df.join(
        materialize_lookup(latest_df, "latest-files"), ["path", "input_no"], "left_semi"
    )


def _matching_inputs(mapping: EventMapping) -> Column:
    """Return the indices of the inputs matching a line. Type-based inputs, often hundreds, share a map lookup."""
    inputs_by_pattern: dict[FilePattern, dict[str, list[int]]] = {}
    matches = []
    for index, source in enumerate(mapping.inputs):
        if source.is_by_type:
            inputs_by_pattern.setdefault(source.files, {}).setdefault(
                source.event_type, []
            ).append(index)
        else:
            matches.append(F.when(source.matches("path"), F.lit([index])))
    for pattern, indices_by_type in inputs_by_pattern.items():
        type_lookup = F.create_map(
            *(F.lit(part) for entry in indices_by_type.items() for part in entry)
        )
        matches.append(
            F.when(
                pattern.matches("path"),
                F.try_element_at(type_lookup, paths.file_type("path")),
            )
        )
    return F.concat(*(F.coalesce(match, F.array()) for match in matches))


def _with_discovered_columns(lines: DataFrame, mapping: EventMapping) -> EventMapping:
    """Infer the mapping's fields: the file type from the path, then every other record key as a literal name."""
    inferred = discover_columns(
        sample_first_records(lines) if mapping.discover == "first" else lines,
        mapping.time_fields,
    )
    inferred.pop(mapping.type_field, None)
    fields = (
        Field(mapping.type_field, is_file_type=True),
        *(Field(key, sql_type, (key,)) for key, sql_type in inferred.items()),
    )
    return replace(
        mapping,
        discover=None,
        inputs=tuple(replace(source, fields=fields) for source in mapping.inputs),
    )


def _record_schema(mapping: EventMapping) -> StructType:
    """Build the schema of the top-level keys the mapping reads: string where sufficient, otherwise variant."""
    needs_variant: dict[str, bool] = {}
    for field in (
        field for source in mapping.inputs for field in source.fields if field.keys
    ):
        required = len(field.keys) > 1 or not is_parsed_from_text(field.type)
        needs_variant[field.keys[0]] = (
            needs_variant.get(field.keys[0], False) or required
        )
    return StructType(
        [
            StructField(key, VariantType() if required else StringType())
            for key, required in needs_variant.items()
        ]
    )
