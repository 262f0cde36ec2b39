"""Handle schema drift by conforming deliveries' column names and types to a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelake import schemas
from farelake.functions.casts import cast_column
from farelake.functions.quoting import quoted
from farelake.functions.times import timestamp_ntz_literal
from farelake.operators.frames import union_by_name


class MissingColumnError(ValueError):
    """A delivery is missing a column required by silver."""


def conformed_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column | str]:
    """Return one expression per target column, matching names case-insensitively and casting as needed.

    Missing optional columns become typed nulls; missing required ones raise ``MissingColumnError``.
    """
    fields_by_name = {field.name.lower(): field for field in source_schema}
    missing = [
        name for name in schemas.REQUIRED.names if name.lower() not in fields_by_name
    ]
    if missing:
        raise MissingColumnError(
            f"required column {', '.join(missing)} is missing from a delivery "
            f"with the columns {', '.join(source_schema.names)}"
        )
    return [
        _conform_column(fields_by_name.get(field.name.lower()), field)
        for field in target_schema
    ]


def conform(
    deliveries: Sequence[DataFrame], schema: StructType = schemas.SOURCE
) -> DataFrame:
    """Union deliveries with different schemas, with declared columns first and extra columns after.

    Each delivery is cast before the union to avoid Spark's implicit type widening, which varies
    with ANSI mode. Supports streaming.
    """
    target_schema = StructType([*schema, *_undeclared_fields(deliveries, schema)])
    return union_by_name(
        df.select(conformed_columns(df.schema, target_schema)) for df in deliveries
    )


def to_bronze(
    deliveries: Sequence[DataFrame],
    schema: StructType = schemas.SOURCE,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Conform deliveries for bronze and add audit columns for the source file and load time."""
    df = conform(deliveries, schema)
    source_columns = [
        quoted(name) for name in df.columns if name not in schemas.DELIVERY_COLUMNS
    ]
    return df.select(
        *source_columns,
        F.col("file_path").alias("_source_file"),
        load_time(loaded_at).alias(schemas.LOADED_AT),
        F.col("file_year").alias("_year"),
        F.col("file_month").alias("_month"),
    )


def load_time(loaded_at: datetime | None = None) -> Column:
    """Return the load timestamp (default: now in UTC) as a literal, so it is stable across task retries."""
    return timestamp_ntz_literal(loaded_at or datetime.now(UTC).replace(tzinfo=None))


def _conform_column(source: StructField | None, target: StructField) -> Column | str:
    if source is None:
        return F.lit(None).cast(target.dataType).alias(target.name)
    if (source.name, source.dataType) == (target.name, target.dataType):
        return quoted(source.name)
    return cast_column(source.name, source.dataType, target.dataType).alias(target.name)


def _undeclared_fields(
    deliveries: Sequence[DataFrame], schema: StructType
) -> list[StructField]:
    """Return the fields not in ``schema``, each with its first-seen casing and a common type."""
    declared_names = {name.lower() for name in schema.names}
    extra_fields: dict[str, list[StructField]] = {}
    for df in deliveries:
        for field in df.schema:
            if field.name.lower() not in declared_names:
                extra_fields.setdefault(field.name.lower(), []).append(field)
    return [
        StructField(fields[0].name, _common_type([field.dataType for field in fields]))
        for fields in extra_fields.values()
    ]


def _common_type(types: Sequence[DataType]) -> DataType:
    if all(data_type == types[0] for data_type in types):
        return types[0]
    for type_family, common_type in (
        (IntegralType, schemas.LONG),
        (NumericType, schemas.DOUBLE),
        ((TimestampType, TimestampNTZType), schemas.TIMESTAMP_NTZ),
    ):
        if all(isinstance(data_type, type_family) for data_type in types):
            return common_type
    return schemas.STRING
