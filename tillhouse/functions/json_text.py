r"""Parse untrusted JSON against a schema, field by field, without leaving the JVM.

Parsing rules:

* input that is not exactly one well-formed UTF-8 JSON object yields a null struct;
* a field that is missing or cannot be cast to its type is null, and other fields are unaffected;
* duplicate keys resolve to the last value, and unknown keys are ignored;
* a non-string value in a string field is read as its JSON text, preserving the original number formatting;
* decimals may be quoted or have an exponent, and are rounded half up.

``from_json`` alone does not satisfy these rules. It accepts trailing content, misparses arrays that contain
an unexpected element, reads ``"12,50"`` as 1250 and spends minutes expanding ``1e99999999``.
A single ``from_json`` pass is therefore used as a fast path, which handles nearly all documents, and the
rest fall back to field-by-field parsing.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, IntegralType, StructType

from tillhouse.schemas import FLAG, TEXT, extend_schema, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Key of the envelope that wraps a document during parsing. Producers cannot guess it, and it is never persisted.
_SENTINEL = f"s{secrets.token_hex(12)}"

# Matches the rest of a string after its opening quote, including the closing quote.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'

# Anchored to the end of the previous match, so they never start inside a string. Group 1 is the skipped text.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+)"({_STRING_REST})'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_REST})*+)([-+.\deE]++)'

_STRING_TAG = "'"
_INTEGER = r"^-?\d+\z"
_DECIMAL = rf"^{_STRING_TAG}?([-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?0*\d{{1,3}})?)\z"
_UNDERFLOW_OR_ZERO_DECIMAL = rf"^{_STRING_TAG}?[-+]?(?=\.?\d)(?:\d{{0,900}}+(?:\.\d*+)?[eE]-0*+\d{{4,}}|0*+\.?0*+[eE][-+]?\d++)\z"
_NEXT_TAGGED_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+)(?:("){_STRING_TAG}({_STRING_REST})|"([^"]*+)")'

# Matches string fields in which ``from_json`` may have normalized a number by round-tripping it through a double.
_MAYBE_NORMALIZED = r'^(?:-?\d++\.\d|[\[{]|"?-?Infinity|0\z)'
_UNUSUAL_DECIMAL = r'(?:"(?!-?\d++\.?\d*+")|[-.\d]++[eE][-+]?\d{3})'


def parse_json_object(value: Column, schema: StructType) -> Column:
    """Parse the bytes in ``value`` into a struct matching ``schema``, following the module's parsing rules.

    Supported field types are strings, integers, decimals and arrays of structs of integers and decimals.
    """
    text = value.cast("string")
    strict_result = F.when(
        ~_has_unusual_decimal(text, schema), _parse_strict(text, schema, verbatim=True)
    )
    return F.when(
        F.is_valid_utf8(text), F.coalesce(strict_result, _parse_lenient(text, schema))
    )


def object_layout(value: Column) -> Column:
    """Return the JSON object in ``value`` with string values emptied and numbers set to 0, or null if invalid.

    Keys, key order and types are preserved, so documents from one producer share a few layouts.
    """
    text = value.cast("string")
    layout = F.regexp_replace(
        F.regexp_replace(text, _NEXT_STRING_VALUE, '$1""'), _NEXT_NUMBER, r"$1\0"
    )
    return F.when(
        F.is_valid_utf8(text) & _parse_strict(text, build_schema()).isNotNull(), layout
    )


def json_type(field_value: Column) -> Column:
    """Return the JSON type of a value extracted as a string from an :func:`object_layout` result."""
    return (
        F.when(field_value.isNull(), "null")
        .when(field_value == "", "string")
        .when(field_value == "0", "number")
        .when(field_value.startswith("{"), "object")
        .when(field_value.startswith("["), "array")
        .otherwise("boolean")
    )


def _parse_strict(text: Column, schema: StructType, verbatim: bool = False) -> Column:
    """Parse ``text`` into a struct, returning null unless it is a single object that conforms to ``schema``.

    The text is parsed as the first element of an array whose second element must be the sentinel. Trailing content
    displaces or hides the sentinel, and the input cannot forge it. With ``verbatim``, the result is also null if
    any string field may have been normalized during parsing.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        build_schema(
            **{_SENTINEL: ArrayType(extend_schema(schema, **{_SENTINEL: FLAG}))},
            error=TEXT,
        ),
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        body = parsed[_SENTINEL]
        valid = (
            parsed["error"].isNull()
            & (F.size(body) == 2)
            & F.get(body, 0).isNotNull()
            & F.get(body, 1)[_SENTINEL]
        )
        for field in schema:
            if verbatim and field.dataType == TEXT:
                valid &= (
                    ~F.get(body, 0)[field.name]
                    .rlike(_MAYBE_NORMALIZED)
                    .eqNullSafe(True)
                )
        return valid

    def unwrap(parsed: Column) -> Column:
        return F.struct(
            *[parsed[_SENTINEL][0][name].alias(name) for name in schema.names]
        )

    return F.get(F.transform(F.filter(F.array(envelope), is_valid), unwrap), 0)


def _parse_lenient(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with invalid fields set to null. Return null if it is not a single object."""

    def cast_fields(raw_fields: Column) -> Column:
        return F.struct(
            *[
                _try_cast_tagged(raw_fields[field.name], field.dataType).alias(
                    field.name
                )
                for field in schema
            ]
        )

    fields = F.get(
        F.transform(F.array(_members(_tag_scalars(text), schema)), cast_fields), 0
    )
    return F.when(_parse_strict(text, build_schema()).isNotNull(), fields)


def _tag_scalars(text: Column) -> Column:
    """Tag the scalars in well-formed JSON to preserve their type and formatting when read as strings.

    Numbers are quoted to keep every digit, and strings are prefixed with an apostrophe:
    ``{"a": 1.50, "b": "1.50"}`` becomes ``{"a": "1.50", "b": "'1.50"}``.
    """
    strings_tagged = F.regexp_replace(text, _NEXT_STRING_VALUE, f'$1"{_STRING_TAG}$2')
    return F.regexp_replace(strings_tagged, _NEXT_NUMBER, '$1"$2"')


def _members(tagged: Column, schema: StructType) -> Column:
    return F.from_json(tagged, build_schema(**dict.fromkeys(schema.names, TEXT)))


def _try_cast_tagged(tagged: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``, returning null if the cast fails."""
    if data_type == TEXT:
        untagged = F.regexp_replace(tagged, _NEXT_TAGGED_VALUE, "$1$2$3$4")
        return F.when(
            tagged.startswith(_STRING_TAG), F.substr(tagged, F.lit(2))
        ).otherwise(untagged)
    if isinstance(data_type, IntegralType):
        return F.when(tagged.rlike(_INTEGER), tagged.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        decimal_text = F.when(
            tagged.rlike(_DECIMAL), F.regexp_extract(tagged, _DECIMAL, 1)
        )
        return decimal_text.when(
            tagged.rlike(_UNDERFLOW_OR_ZERO_DECIMAL), "0"
        ).try_cast(data_type)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        element_schema = data_type.elementType
        elements = F.transform(
            F.from_json(tagged, ArrayType(TEXT)),
            lambda item: _members(item, element_schema),
        )
        return F.transform(
            elements,
            lambda item: F.struct(
                *[
                    _try_cast_tagged(item[f.name], f.dataType).alias(f.name)
                    for f in element_schema
                ]
            ),
        )
    raise TypeError(f"cannot read a JSON field as {data_type.simpleString()}")


def _has_unusual_decimal(text: Column, schema: StructType) -> Column:
    """Return whether a decimal field contains a long exponent or a string that is not a plain number.

    Unicode-escaped letters also match, because they could hide such a field's name. One pattern per field is
    several times faster than a combined pattern, because each starts with a literal.
    """
    names = _decimal_field_names(schema)
    is_unusual = text.rlike(r"\\u00[3-7]") if names else F.lit(False)
    for name in names:
        is_unusual |= text.rlike(rf'{re.escape(name)}"\s*+:\s*+{_UNUSUAL_DECIMAL}')
    return is_unusual


def _decimal_field_names(schema: StructType) -> list[str]:
    names = []
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            names.append(field.name)
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            names += _decimal_field_names(field.dataType.elementType)
    return names
