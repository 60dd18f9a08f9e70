"""Schema merging, comparison and normalization."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lakepipe.errors import SchemaConflictError
from lakepipe.frames import union_all
from lakepipe.functions.text import column

_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_MAX_DECIMAL_PRECISION = 38


class ColumnChange(NamedTuple):
    """A column that was 'added', 'removed' or 'retyped'."""

    name: str
    change: str
    old_type: str | None
    new_type: str | None

    def __str__(self) -> str:
        return f"{self.name} ({self.change})"


def widen_types(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type of ``left`` and ``right``.

    Spark's built-in rules are unsuitable: Parquet schema merging rejects bigint with double, and a
    union silently coerces strings to numbers. Here, mixing string with another type is a conflict.
    """
    pair = (left, right)

    def are_both(type_classes: type | tuple[type, ...]) -> bool:
        return all(isinstance(dtype, type_classes) for dtype in pair)

    if left == right or NullType() in pair:
        return right if left == NullType() else left
    if are_both(IntegralType):
        return max(pair, key=_INTEGER_TYPES.index)
    if are_both((IntegralType, DecimalType)):
        return _widen_decimals(
            [
                dtype if isinstance(dtype, DecimalType) else DecimalType(19, 0)
                for dtype in pair
            ]
        )
    if are_both(NumericType):
        return DoubleType()
    if are_both(_TEMPORAL_TYPES):
        return TimestampType()
    if are_both(ArrayType):
        return ArrayType(widen_types(left.elementType, right.elementType))
    if are_both(StructType):
        return common_schema([*left, *right])
    raise SchemaConflictError(f"{left.simpleString()} and {right.simpleString()}")


def _widen_decimals(decimals: Sequence[DecimalType]) -> DataType:
    scale = max(decimal.scale for decimal in decimals)
    precision = max(decimal.precision - decimal.scale for decimal in decimals) + scale
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_PRECISION
        else DoubleType()
    )


def common_schema(fields: Iterable[StructField]) -> StructType:
    """Merge fields by name into one schema, widening types and preserving first-seen order."""
    types: dict[str, DataType] = {}
    for field in fields:
        try:
            types[field.name] = widen_types(
                types.get(field.name, NullType()), field.dataType
            )
        except SchemaConflictError as error:
            raise SchemaConflictError(f"{field.name}: {error}") from None
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_by_name(column(f.name), source_types.get(f.name), f.dataType).alias(
                f.name
            )
            for f in fields
        )
    )


def _cast_by_name(
    value: Column, from_type: DataType | None, to_type: DataType
) -> Column:
    """Cast a column, matching struct fields by name rather than by position."""
    if from_type == to_type:
        return value
    if isinstance(from_type, StructType) and isinstance(to_type, StructType):
        source_types = {field.name: field.dataType for field in from_type}
        field_exprs = (
            _cast_by_name(value[f.name], source_types.get(f.name), f.dataType).alias(
                f.name
            )
            for f in to_type
        )
        return F.when(value.isNotNull(), F.struct(*field_exprs))
    if isinstance(from_type, ArrayType) and isinstance(to_type, ArrayType):
        return F.transform(
            value,
            lambda element: _cast_by_name(
                element, from_type.elementType, to_type.elementType
            ),
        )
    return (F.lit(None) if from_type is None else value).cast(to_type)


def union_permissive(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with null."""
    schema = common_schema(field for df in dfs for field in df.schema)
    return union_all(conform_to_schema(df, schema) for df in dfs)


def target_type(dtype: DataType) -> DataType:
    """Map a Spark type to one of the six scalar types that load targets store."""
    if isinstance(dtype, IntegralType):
        return LongType()
    if isinstance(dtype, (FloatType, DoubleType)):
        return DoubleType()
    if isinstance(dtype, _TEMPORAL_TYPES):
        return TimestampType()
    return dtype if isinstance(dtype, (BooleanType, BinaryType)) else StringType()


def normalize(df: DataFrame, leave: Collection[str] = ()) -> DataFrame:
    """Cast each column not in ``leave`` to its :func:`target_type`: decimals to strings, nested values to JSON."""

    def cast_field(field: StructField) -> Column:
        value = column(field.name)
        return (
            F.to_json(value)
            if isinstance(field.dataType, _NESTED_TYPES)
            else value.try_cast(target_type(field.dataType))
        )

    fields_to_cast = [
        f
        for f in df.schema
        if f.dataType != target_type(f.dataType) and f.name not in leave
    ]
    return df.withColumns({field.name: cast_field(field) for field in fields_to_cast})


def diff_schemas(old: StructType, new: StructType) -> tuple[ColumnChange, ...]:
    """Return the column changes between two schemas, sorted by name. Column order is ignored."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old, new)
    )
    return tuple(
        ColumnChange(
            name,
            (
                "added"
                if name not in old_types
                else "removed" if name not in new_types else "retyped"
            ),
            old_types.get(name),
            new_types.get(name),
        )
        for name in sorted(old_types | new_types)
        if old_types.get(name) != new_types.get(name)
    )
