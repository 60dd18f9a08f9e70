"""Read Parquet and CSV files stored in a binary ``content`` column.

Spark's file readers require one schema for all files, and either fail or return partial data on a corrupt
file. Here each file is decoded in a task with its own schema, and is accepted or rejected as a whole.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    FloatType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from lakepipe.frames import collect_at_most
from lakepipe.functions import paths
from lakepipe.functions.values import COLUMN_TYPES, read_text
from lakepipe.operators.schema import common_schema, target_type
from lakepipe.sources.rejects import build_reject_column

PARQUET_MAGIC = b"PAR1"
MAX_COLUMN_VARIANTS = 100_000
WHOLE_FILE_BYTES = 16 * 1024 * 1024

# Exceptions Arrow raises for malformed input. Out-of-memory errors are excluded so that they fail the task.
_DECODING_ERRORS = (ValueError, TypeError, LookupError, NotImplementedError, OSError)
_COLUMN_INFO_SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("type", StringType())
    .add("target_type", StringType())
)
_INSPECTION_SCHEMA = (
    StructType()
    .add("row_count", LongType())
    .add("columns", ArrayType(_COLUMN_INFO_SCHEMA))
)
_INSPECTION_SCHEMA = _INSPECTION_SCHEMA.add("is_plain", BooleanType())
_SPARK_COMPATIBLE_TYPES = [
    pa.type_for_alias(name)
    for name in "bool i1 i2 i4 i8 f4 f8 string binary date32".split()
]


def check_parquet_magic(content: str = "content") -> Column:
    """Check the Parquet magic bytes in the header and footer. Return the failure reason, or null if both match."""
    magic_length = len(PARQUET_MAGIC)
    return (
        F.when(F.length(content) < 2 * magic_length, "too_short")
        .when(
            F.substring(content, 1, magic_length) != F.lit(PARQUET_MAGIC), "bad_header"
        )
        .when(
            F.substring(content, -magic_length, magic_length) != F.lit(PARQUET_MAGIC),
            "bad_footer",
        )
    )


def inspect_files(
    files_df: DataFrame, is_csv: Column | None = None, keep_content: bool = False
) -> DataFrame:
    """Decode each file and add the inspection results, dropping ``content`` unless ``keep_content`` is set.

    ``verdict`` is a :func:`check_parquet_magic` failure reason, 'unreadable' or 'ok'. Files that are 'ok' have a
    ``row_count``, ``columns`` and ``is_plain`` (whether Spark can read them natively). Malformed content never raises.
    """
    is_csv = F.lit(False) if is_csv is None else is_csv
    prepared_df = files_df.withColumns(
        {
            "actual_bytes": F.length("content").cast("bigint"),
            "verdict": F.when(~is_csv, check_parquet_magic()),
            "csv": is_csv,
        }
    )
    columns_to_drop = ["csv"] if keep_content else ["csv", "content"]
    result_type = to_arrow_type(_INSPECTION_SCHEMA)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _inspect_file(content.as_buffer(), csv_flag.as_py())
                for content, csv_flag in zip(batch["content"], batch["csv"])
            ]
            yield batch.drop_columns(columns_to_drop).append_column(
                "findings", pa.array(results, result_type)
            )

    schema = StructType(
        [
            *prepared_df.drop(*columns_to_drop).schema,
            StructField("findings", _INSPECTION_SCHEMA),
        ]
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("findings").isNull(), "unreadable").otherwise("ok")
    )
    inspected_df = prepared_df.mapInArrow(inspect_batches, schema).withColumn(
        "verdict", verdict
    )
    return inspected_df.select("*", "findings.*").drop("findings")


def check_integrity(files_df: DataFrame) -> DataFrame:
    """Report each snapshot file's size, verdict and row count, and whether it matches its declared size."""
    size_matches = F.col("declared_bytes") == F.col("actual_bytes")
    inspected_df = inspect_files(files_df.select("path", "declared_bytes", "content"))
    return inspected_df.select(
        "path",
        "actual_bytes",
        "verdict",
        size_matches.alias("size_matches"),
        "row_count",
    )


def collect_column_variants(inspected_df: DataFrame, *group_keys: str) -> list[Row]:
    """Collect the distinct column ``name`` and ``type`` pairs of readable files per group, ordered by position."""
    columns_df = inspected_df.select(*group_keys, F.posexplode("columns"))
    variants_df = columns_df.groupBy(*group_keys, "col.name", "col.type").agg(
        F.min("pos").alias("pos")
    )
    rows = collect_at_most(variants_df, MAX_COLUMN_VARIANTS, "different columns")
    return sorted(rows, key=lambda row: (row.pos, row.name, row.type))


def merge_column_variants(variants: Iterable[Row]) -> StructType:
    """Merge the output of :func:`collect_column_variants` into one schema. Null-typed columns become strings."""
    field_specs = ({"name": row.name, "type": json.loads(row.type)} for row in variants)
    schema = common_schema(map(StructField.fromJson, field_specs))
    return StructType(
        [
            StructField(f.name, StringType()) if f.dataType == NullType() else f
            for f in schema
        ]
    )


def read_files(
    files_df: DataFrame,
    schema: StructType | str | None = None,
    fill: Sequence[str] = (),
    is_csv: Column | None = None,
    are_readable: bool = False,
) -> DataFrame:
    """Read all files, matching columns to ``schema`` by name and emitting one rejected row per corrupt file.

    If no schema is given, it is inferred in an extra pass. Missing columns are null unless listed in
    ``fill``, in which case they come from the same-named column of ``files_df``. Values that cannot be cast
    become null without rejecting the file. ``are_readable`` skips validation so that files are decoded only once.
    """
    if schema is None:
        schema = merge_column_variants(
            collect_column_variants(
                inspect_files(files_df.select("path", "content"), is_csv)
            )
        )
    target_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    text_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    output_schema = (
        StructType()
        .add("typed", target_schema)
        .add("text", text_schema)
        .add("path", "string")
        .add("problem", "string")
    )
    arrow_schema = pa.schema(list(to_arrow_type(output_schema)))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, csv_flag, fill_values in zip(*batch.columns):
                read_batches = partial(
                    _read_file_batches,
                    content.as_buffer(),
                    csv_flag.as_py(),
                    fill_values.as_py(),
                    arrow_schema,
                )
                is_small = content.as_buffer().size <= WHOLE_FILE_BYTES
                yield from (
                    read_batches()
                    if are_readable
                    else _validate_or_reject_file(
                        read_batches, is_small, path.as_py(), arrow_schema
                    )
                )

    input_df = files_df.select(
        "path",
        "content",
        (F.lit(False) if is_csv is None else is_csv).alias("csv"),
        F.struct(*fill).alias("fill"),
    )
    reject_reason = F.col("problem")
    reject_column = build_reject_column(
        reject_reason.isNotNull(), reject_reason, beside=target_schema.names
    )
    return input_df.mapInArrow(decode_batches, output_schema).select(
        *(_coalesce_typed_value(field).alias(field.name) for field in target_schema),
        reject_column,
    )


def filter_drop_folder_files(files_df: DataFrame, folder: str = "") -> DataFrame:
    """Filter to the ``*.parquet`` and ``*.csv`` files in ``folder``, excluding subfolders."""
    file_name = paths.file_name("path")
    prefix = f"{folder.strip('/')}/" if folder else ""
    is_direct_child = paths.clean_path("path") == F.concat(F.lit(prefix), file_name)
    return files_df.where(
        is_direct_child & (file_name.endswith(".csv") | file_name.endswith(".parquet"))
    )


def read_drop_folder(
    files_df: DataFrame, folder: str = "", schema: StructType | str | None = None
) -> DataFrame:
    """Read the files selected by :func:`filter_drop_folder_files` using :func:`read_files`."""
    return read_files(
        filter_drop_folder_files(files_df, folder),
        schema,
        is_csv=paths.file_name("path").endswith(".csv"),
    )


def _coalesce_typed_value(field: StructField) -> Column:
    """Return the typed value if present, otherwise parse the string value with the shared text parsing rules."""
    type_name = field.dataType.simpleString()
    text_value = F.col("text")[field.name]
    typed_value = F.col("typed")[field.name]
    if type_name in COLUMN_TYPES:
        return F.coalesce(typed_value, read_text(text_value, type_name))
    return (
        F.coalesce(typed_value, text_value.try_cast(field.dataType))
        if isinstance(field.dataType, AtomicType)
        else typed_value
    )


def _inspect_file(content: pa.Buffer, is_csv: bool) -> dict | None:
    row_count = 0
    try:
        for table in _decode_chunks(content, is_csv):
            row_count += table.num_rows
    except _DECODING_ERRORS:
        return None
    spark_types = {field.name: _to_spark_type(field.type) for field in table.schema}
    columns = [
        (name, data_type.json(), target_type(data_type).simpleString())
        for name, data_type in spark_types.items()
    ]
    is_spark_readable = 0 < len(spark_types) == table.num_columns and all(
        map(_is_spark_compatible, table.schema.types)
    )
    return {"row_count": row_count, "columns": columns, "is_plain": is_spark_readable}


def _read_file_batches(
    content: pa.Buffer, is_csv: bool, fill: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one file's record batches. Columns cast to the target type go under ``typed``, the rest under ``text``."""
    target_struct = schema.field("typed").type
    for table in _decode_chunks(content, is_csv, target_struct.names):
        column_pairs = [
            _conform_column(table, field, fill.get(field.name))
            for field in target_struct
        ]
        struct_columns = {
            name: pa.table(
                list(arrays), pa.schema(list(schema.field(name).type))
            ).to_struct_array()
            for name, arrays in zip(("typed", "text"), zip(*column_pairs))
        }
        yield from _pad_with_null_columns(
            struct_columns, len(struct_columns["typed"]), schema
        )


def _validate_or_reject_file(
    read_batches: Callable[[], Iterator[pa.RecordBatch]],
    is_small: bool,
    path: str,
    schema: pa.Schema,
) -> Iterable[pa.RecordBatch]:
    """Return the batches if the whole file decodes, otherwise one rejected row. Large files get a dry run first."""
    try:
        if is_small:
            return list(read_batches())
        deque(read_batches(), maxlen=0)
        return read_batches()
    except _DECODING_ERRORS as error:
        return _pad_with_null_columns(
            {"path": pa.array([path]), "problem": pa.array([str(error)])}, 1, schema
        )


def _pad_with_null_columns(
    arrays: dict[str, pa.Array], size: int, schema: pa.Schema
) -> list[pa.RecordBatch]:
    columns = [
        arrays[field.name] if field.name in arrays else pa.nulls(size, field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema).to_batches(max_chunksize=10_000)


def _decode_chunks(
    content: pa.Buffer, is_csv: bool, text_columns: Sequence[str] = ()
) -> Iterable[pa.Table]:
    """Decode a file into one or more Arrow tables. Large Parquet files are decoded one row group at a time."""
    if is_csv:
        return [_read_csv(content, text_columns)]
    if content[: len(PARQUET_MAGIC)].to_pybytes() != PARQUET_MAGIC:
        raise ValueError("the content does not start like a Parquet file")
    parquet_file = pyarrow.parquet.ParquetFile(pa.BufferReader(content))
    if content.size <= WHOLE_FILE_BYTES or not parquet_file.num_row_groups:
        return [parquet_file.read(use_threads=False)]
    return (
        parquet_file.read_row_group(group, use_threads=False)
        for group in range(parquet_file.num_row_groups)
    )


def _read_csv(content: pa.Buffer, text_columns: Sequence[str]) -> pa.Table:
    return pyarrow.csv.read_csv(
        pa.BufferReader(content),
        pyarrow.csv.ReadOptions(use_threads=False, block_size=content.size + 1),
        pyarrow.csv.ParseOptions(newlines_in_values=True),
        pyarrow.csv.ConvertOptions(
            column_types=dict.fromkeys(text_columns, pa.string())
        ),
    )


def _conform_column(
    table: pa.Table, field: pa.Field, fill: object
) -> tuple[pa.Array | pa.ChunkedArray, ...]:
    """Return the column for ``field`` as a ``(typed, text)`` pair of arrays, at least one of which is all null."""
    typed_nulls = pa.nulls(table.num_rows, field.type)
    text_nulls = pa.nulls(table.num_rows, pa.string())
    if field.name not in table.column_names:
        return pa.repeat(pa.scalar(fill, field.type), table.num_rows), text_nulls
    values = table.column(table.column_names.index(field.name))
    if _to_spark_type(values.type) != StringType():
        with suppress(*_DECODING_ERRORS):
            options = pc.CastOptions(
                field.type, allow_time_truncate=True, allow_float_truncate=True
            )
            return pc.cast(values, options=options), text_nulls
    with suppress(*_DECODING_ERRORS):
        return typed_nulls, pc.cast(values, pa.string())
    return typed_nulls, text_nulls


def _is_spark_compatible(kind: pa.DataType) -> bool:
    """Return whether Spark's native Parquet reader is guaranteed to read this type the same way as Arrow."""
    return kind in _SPARK_COMPATIBLE_TYPES or (
        pa.types.is_timestamp(kind) and kind.unit in ("ms", "us")
    )


def _to_spark_type(kind: pa.DataType) -> DataType:
    """Map an Arrow type to a Spark type, falling back to string if Spark has no equivalent."""
    if pa.types.is_unsigned_integer(kind):
        return LongType()
    if pa.types.is_float16(kind):
        return FloatType()
    if pa.types.is_time(kind):
        return StringType()
    try:
        return from_arrow_type(kind)
    except PySparkTypeError:
        return StringType()
