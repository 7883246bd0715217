"""Column expressions for strict parsing of JSON Lines records.

Spark's JSON reader is too permissive for validating input: it accepts single quotes and ignores
content after the first value. It is also too strict: a single type mismatch marks the whole line
as corrupt. These expressions separate syntax validation from type conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wagelens.functions.pay import to_int_or_null
from wagelens.functions.text import is_blank
from wagelens.schema import SOURCE_KEY_BY_COLUMN, POSTING_SCHEMA

STATUS_LOADED = "loaded"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_NAN_PATTERN = rf'\G((?:[^"N]++|"{_STRING_BODY_PATTERN}")*+)NaN'

# String fields accept any JSON value as text. Others are read as variants and type-checked later.
_DOCUMENT_SCHEMA = StructType(
    [
        StructField(
            SOURCE_KEY_BY_COLUMN[f.name],
            f.dataType if f.dataType == StringType() else VariantType(),
        )
        for f in POSTING_SCHEMA
    ]
)


def replace_nan_with_null(line: Column) -> Column:
    """Replace each unquoted ``NaN``, which pandas writes for missing values, with ``null``."""
    replaced = F.regexp_replace(line, _UNQUOTED_NAN_PATTERN, "$1null")
    return F.when(line.contains("NaN"), replaced).otherwise(line)


def _parses_when_wrapped(prefix: str, line: Column, suffix: str) -> Column:
    wrapped = F.concat(F.lit(prefix), line, F.lit(suffix))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    return F.from_json(wrapped, "corrupt string", options)["corrupt"].isNull()


def line_status(line: Column) -> Column:
    """Classify a line as ``blank``, ``malformed``, ``not_object`` or ``loaded``.

    Expects the output of :func:`replace_nan_with_null`. No trailing content is valid in both an
    array and an object, so a line that parses when wrapped in each contains exactly one value.
    Both parses skip over the content without materializing it. The common case, an object whose
    only closing brace is its last character, needs only the object-wrapped parse.
    """
    has_valid_end = line.rlike(r"\A\{[^}]*+\}\z") | _parses_when_wrapped(
        '{"v":[', line, "]}"
    )
    is_single_value = _parses_when_wrapped('{"v":', line, "}") & has_valid_end
    return (
        F.when(is_blank(line), "blank")
        .when(~is_single_value, "malformed")
        .when(~line.rlike(r"\A\s*+\{"), "not_object")
        .otherwise(STATUS_LOADED)
    )


def parse_document(line: Column) -> Column:
    """Parse a valid line into a struct of posting keys. Duplicate keys keep their last value."""
    return F.from_json(line, _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return value
    literal = F.to_json(value)
    if data_type == BooleanType():
        return F.when(literal == "true", True).when(literal == "false", False)
    number = literal.try_cast("double")
    return to_int_or_null(number) if data_type == IntegerType() else number


def extract_posting_fields(document: Column) -> list[Column]:
    """Extract typed posting columns. Type mismatches, such as quoted numbers, become null."""
    return [
        _cast_variant(document[SOURCE_KEY_BY_COLUMN[f.name]], f.dataType).alias(f.name)
        for f in POSTING_SCHEMA
    ]


def parse_tagged_entries(line: Column) -> Column:
    """Parse a valid line into its top-level ``(key, value)`` pairs, preserving order.

    Every string, including keys, is prefixed with ``s`` so that a value's first character
    identifies its JSON type.
    """
    tagged = F.regexp_replace(line, f'"({_STRING_BODY_PATTERN})"', '"s$1"')
    return F.map_entries(
        F.from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def strip_type_tag(key: Column) -> Column:
    return F.substr(key, F.lit(2))


def json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def posting_to_json() -> Column:
    """Serialize a posting as one JSON line, using source key names and explicit nulls."""
    fields = [F.col(name).alias(key) for name, key in SOURCE_KEY_BY_COLUMN.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
