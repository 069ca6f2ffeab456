"""Strict JSON document parsing.

Tables missing from a listing are dropped, so a malformed document must never be treated as an empty
one. ``from_json`` alone is too permissive: it ignores trailing content after the first value, and
it coerces any JSON value to a string where the schema declares one.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Placeholder schema type for a field that accepts any JSON value.
ANY_VALUE = "void"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damage",
}


def parse_document(
    text: Column | str,
    schema_ddl: str,
    extract: Callable[[Column], Column] | None = None,
) -> Column:
    """Parse ``text`` using the struct or map schema ``schema_ddl``.

    The result is null unless the text is exactly one complete document matching the schema.
    Missing, null and unknown fields are allowed. String fields are returned as variants holding a
    string or null; casting costs about as much as parsing, so cast only the fields you need. Fields
    declared as ``ANY_VALUE`` are returned as uninterpreted text. ``extract`` optionally selects
    part of the document.

    Returns a generator expression that yields exactly one row, for ``select`` or ``withColumn``.
    Predicates cannot be pushed down through a generator, so each text is parsed once no matter how
    many downstream filters reference it.
    """
    schema = DataType.fromDDL(schema_ddl)
    # Wrap the document in an array between two sentinels. They contain the document's own digest,
    # so it cannot forge them, and any content that closes or restarts the array loses a sentinel.
    document = let(
        F.sha2(text, 256), lambda digest: _parse_with_envelope(text, digest, schema)
    )
    return F.explode(F.array(let(document, extract) if extract else document))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_with_envelope(
    text: Column | str, digest: Column, schema: DataType
) -> Column:
    item_type = _strings_as_variants(schema)
    if isinstance(item_type, StructType):
        item_type.add("seal", StringType())
    envelope_type = (
        StructType().add("items", ArrayType(item_type)).add("damage", "string")
    )
    sentinel = F.concat(F.lit('{"seal":["'), digest, F.lit('"]}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def unwrap(envelope: Column) -> Column:
        first, document, last = (F.get(envelope["items"], index) for index in range(3))
        is_well_formed = envelope.damage.isNull() & (
            F.array_size(envelope["items"]) == 3
        )
        for item in (first, last):
            is_well_formed &= item["seal"].cast("string").contains(digest)
        return F.when(
            is_well_formed & _has_valid_string_types(document, schema), document
        )

    return let(F.from_json(wrapped, envelope_type, _STRICT_OPTIONS), unwrap)


def list_length(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def _strings_as_variants(schema: DataType) -> DataType:
    """Replace a schema's string types with variants, which preserve the original JSON type."""
    match schema:
        case StringType():
            return VariantType()
        case NullType():
            return StringType()
        case ArrayType():
            return ArrayType(_strings_as_variants(schema.elementType))
        case MapType():
            return MapType(schema.keyType, _strings_as_variants(schema.valueType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _strings_as_variants(field.dataType))
                    for field in schema
                ]
            )
    return schema


def _has_valid_string_types(value: Column, schema: DataType) -> Column:
    """Check that every string field in ``schema`` is a JSON string, null or missing."""
    match schema:
        case StringType():
            is_valid = F.schema_of_variant(value).isin("STRING", "VOID")
        case ArrayType():
            is_valid = F.forall(
                value, lambda x: _has_valid_string_types(x, schema.elementType)
            )
        case MapType():
            return _has_valid_string_types(
                F.map_values(value), ArrayType(schema.valueType)
            )
        case StructType():
            checks = [
                _has_valid_string_types(value[field.name], field.dataType)
                for field in schema
            ]
            return reduce(operator.and_, checks)
        case _:
            return F.lit(True)
    return F.coalesce(is_valid, F.lit(True))
