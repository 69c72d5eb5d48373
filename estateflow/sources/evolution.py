"""Schema evolution through new columns and lossless type widening. Values are never truncated."""

from collections.abc import Collection

from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

# Lossless widening chains, narrowest type first. Spark can read a narrower type as a wider one in any file format.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
)


def evolve_schema(
    existing: StructType, incoming: StructType, fixed: Collection[str] = ()
) -> StructType:
    """Merge the ``existing`` and ``incoming`` schemas, matching column names case-insensitively.

    New columns are appended, but ``NullType`` columns are skipped until they have a concrete type. Columns in
    ``fixed`` keep their type. Raises ``ValueError`` if neither of a column's types widens losslessly to the other.
    """
    incoming_fields = {
        field.name.lower(): field
        for field in incoming.toNullable()
        if field.dataType != NullType()
    }
    field_pairs = [
        (field, incoming_fields.pop(field.name.lower(), field)) for field in existing
    ]
    return StructType(
        [
            *(
                old if old.name in fixed else _widen_field(old, new)
                for old, new in field_pairs
            ),
            *incoming_fields.values(),
        ]
    )


def _widen_field(existing: StructField, incoming: StructField) -> StructField:
    existing_type = existing.dataType
    incoming_type = incoming.dataType
    if existing_type.simpleString() == incoming_type.simpleString():
        return existing
    for chain in _WIDENINGS:
        if existing_type in chain and incoming_type in chain:
            return StructField(
                existing.name,
                max(existing_type, incoming_type, key=chain.index),
                metadata=existing.metadata,
            )
    raise ValueError(
        f"the column {existing.name!r} holds {existing_type.simpleString()}, and cannot take {incoming_type.simpleString()}"
    )
