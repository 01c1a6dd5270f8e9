"""Strict JSON validation using built-in Spark expressions.

`from_json` is lenient: it ignores unknown fields, coerces any value to a string when the schema asks for one and
stops after the first value. These helpers add the missing checks without leaving the JVM. Field names
and types are validated against a document's *signature*, the string returned by `schema_of_variant`. It merges
all elements of an array into one type, so a single regex match covers thousands of elements.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.numbers import parse_digits

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# To detect trailing content, the input is parsed as the first element of an array whose second element
# has this sentinel field. The parser only reaches the sentinel if the input is exactly one value.
_END_SENTINEL = "_end_of_checked_text"

# Integers too large for 64 bits are typed as decimals of 19 digits or more.
_INTEGER_TYPE_PATTERN = r"BIGINT|DECIMAL\((?:19|[23][0-9]),0\)"


@dataclass(frozen=True)
class JsonSchema:
    """Expected schema of a JSON value: the Spark type to parse it as, and a regex for its signature.

    The regex rejects unknown fields and type mismatches. A field that is missing or null in only some
    elements of an array does not affect the signature; it appears as null in the parsed result.
    """

    read_as: str
    pattern: str

    def fits(self, signature: Column) -> Column:
        return signature.rlike(rf"\A{self.pattern}\z")

    def read(self, text: Column) -> Column:
        return F.from_json(text, self.read_as, _STRICT_JSON_OPTIONS)


JSON_STRING = JsonSchema("string", "STRING")
JSON_BOOLEAN = JsonSchema("boolean", "BOOLEAN")
# A regex cannot balance arbitrarily nested brackets, so after an array or object this may also consume later fields.
JSON_ANY = JsonSchema("variant", r"[A-Z]++(?:\([0-9,]++\)|(?s:<.*>))?")
# The representation can vary between array elements, so each value is validated by `coerce_integer`.
JSON_INTEGER_LIKE = JsonSchema(
    "variant", r"(?:BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|STRING|VARIANT)"
)


def array_of(element: JsonSchema) -> JsonSchema:
    return JsonSchema(f"array<{element.read_as}>", f"ARRAY<(?:VOID|{element.pattern})>")


def object_of(**fields: JsonSchema) -> JsonSchema:
    """Build the schema of an object with exactly these fields."""
    fields_ddl = ", ".join(
        f"{name}: {schema.read_as}" for name, schema in fields.items()
    )
    patterns = ", ".join(f"{name}: {fields[name].pattern}" for name in sorted(fields))
    return JsonSchema(f"struct<{fields_ddl}>", f"OBJECT<{patterns}>")


def _append_end_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))


def parse_value(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value."""
    parsed = F.array(F.try_parse_json(_append_end_sentinel(text)))
    validated = F.filter(
        parsed, lambda pair: F.try_variant_get(pair, f"$[1].{_END_SENTINEL}", "boolean")
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the text as a struct, or null unless it is exactly one object. Fields of the wrong type become null."""
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    schema = f"pair array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, faulty_text string"
    document = F.concat(F.lit('{"pair":'), _append_end_sentinel(text), F.lit("}"))
    parsed = F.from_json(
        document,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "faulty_text"},
    )

    def is_well_formed(record: Column) -> Column:
        # `from_json` continues past both malformed strings and type mismatches, so re-parse only corrupt records.
        is_json = (
            record["faulty_text"].isNull()
            | F.try_parse_json(record["faulty_text"]).isNotNull()
        )
        return F.get(record["pair"], 1)[_END_SENTINEL] & is_json

    return F.get(F.get(F.filter(F.array(parsed), is_well_formed), 0)["pair"], 0)


def get_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def coerce_integer(value: Column, data_type: str) -> Column:
    """Cast a variant such as `1`, `1.0` or `"1"` to the integer type. Return null for other forms or on overflow."""
    variant_type = F.schema_of_variant(value)
    is_integral = (
        (variant_type == "BIGINT")
        | variant_type.endswith(",0)")
        | ((variant_type == "DOUBLE") & (value.try_cast("double") % 1 == 0))
    )
    number = F.when(is_integral, value.try_cast("bigint")).when(
        variant_type == "STRING", parse_digits(value.cast("string"))
    )
    return number.try_cast(data_type)


def as_strict_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def coerce_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string or integer; otherwise return null."""
    return F.when(
        F.schema_of_variant(value).rlike(rf"\A(?:STRING|{_INTEGER_TYPE_PATTERN})\z"),
        value.cast("string"),
    )
