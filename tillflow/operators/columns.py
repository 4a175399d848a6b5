"""Schema evolution: merge and align the schemas of different batches by column name."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from tillflow.functions.names import quoted

_LONG_DIGITS = 20
_MAX_DECIMAL_PRECISION = 38


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a type that both types widen to losslessly, falling back to ``variant``."""

    def both_are(*type_classes: type) -> bool:
        return isinstance(left, type_classes) and isinstance(right, type_classes)

    if left.simpleString() == right.simpleString() or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if both_are(ArrayType):
        return ArrayType(wider_type(left.elementType, right.elementType))
    if both_are(IntegralType):
        return LongType()
    if both_are(IntegralType, DecimalType):
        integer_digits, scale = map(
            max, _integer_digits_and_scale(left), _integer_digits_and_scale(right)
        )
        if integer_digits + scale <= _MAX_DECIMAL_PRECISION:
            return DecimalType(integer_digits + scale, scale)
    return VariantType()


def _integer_digits_and_scale(data_type: DataType) -> tuple[int, int]:
    """Return the maximum digits before and after the decimal point for an exact numeric type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return _LONG_DIGITS, 0


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, widening existing columns where needed and appending new ones."""
    column_types = {field.name: field.dataType for field in existing}
    for field in incoming:
        column_types[field.name] = wider_type(
            column_types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``, filling any missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )
