"""Parse JSON that may be malformed or have inconsistent field types.

Values are always parsed with `from_json`. The variant type is used only to detect JSON types: it
decodes strings with the JVM's default charset, which corrupts names when that isn't UTF-8.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    transform,
    when,
    zip_with,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser stops after the first value, so it accepts `{"a": 1}<html>`. The input is therefore
# wrapped with a trailing sentinel, which the parser reaches only after one complete value.
# The sentinel is randomized per run so that input data can't collide with it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse(text: Column, schema: str) -> Column:
    """Parse valid JSON. Type mismatches become null, but string fields accept any value as text."""
    return from_json(text, schema, _STANDARD_JSON)


def read_object(text: Column, schema: str) -> Column:
    """Parse to a struct like `parse`; null unless the text is exactly one complete JSON object."""

    def parse_sentinel(document: Column) -> Column:
        wrapped = concat(lit("["), document, lit(f',{{"{_END_SENTINEL}": true}}]'))
        return parse(wrapped, f"array<struct<{_END_SENTINEL}: boolean>>")

    permissive_result = when(
        parse_sentinel(text) == parse_sentinel(lit("{}")), parse(text, schema)
    )
    return coalesce(_parse_strict(text, schema, as_array=False), permissive_result)


def read_array(text: Column) -> Column:
    """Return each element as JSON text; null unless the text is exactly one complete JSON array."""

    def extract_elements(parsed: Column) -> Column:
        return when(
            get(parsed, 1) == lit([_END_SENTINEL]),
            _restore_json_elements(get(parsed, 0), text, ()),
        )

    wrapped = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    return _evaluate_once(parse(wrapped, "array<array<string>>"), extract_elements)


def read_objects(text: Column, schema: str) -> Column:
    """Parse the elements of `read_array` as structs. Non-object elements become null."""
    per_element_result = transform(
        read_array(text),
        lambda element: when(element.startswith("{"), parse(element, schema)),
    )
    return coalesce(_parse_strict(text, schema, as_array=True), per_element_result)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark won't inline it into filters."""
    return explode(array(expr))


@dataclass(frozen=True)
class JsonObject:
    """A JSON object's raw `text` and its `fields`, parsed into a struct of strings.

    The text is reparsed only for the few rows where a field's JSON type is ambiguous.
    """

    text: Column
    fields: Column

    def field(self, *keys: str) -> Column:
        return reduce(lambda parent, key: parent[key], keys, self.fields)

    def name(self, *keys: str) -> Column:
        """Return a non-empty string or number field. Objects, arrays and booleans yield null."""
        return self._if_name(self.field(*keys), keys)

    def bare_name(self, key: str) -> Column:
        """Like `name`, for a field that holds a scalar where the schema expects an object."""
        scalar = _evaluate_once(
            _parse_at_path(self.text, [key], "string"),
            lambda v: self._if_name(v, [key]),
        )
        return when(self.field(key).isNull(), scalar)

    def holds_string(self, expected: str, *keys: str) -> Column:
        """Return whether a field equals the JSON string `expected` (1 is not "1"). Never null."""
        is_string = _is_string(_parse_at_path(self.text, keys, "variant"))
        return when(self.field(*keys) == expected, is_string).otherwise(False)

    def items(self, *keys: str) -> Column:
        """Return an `array<string>` field as JSON texts, wrapping a single object in an array."""
        is_object = _parse_at_path(self.text, keys, "struct<_: string>").isNotNull()
        elements = self.field(*keys)
        return when(
            elements.isNotNull(), _restore_json_elements(elements, self.text, keys)
        ).when(is_object, array(_parse_at_path(self.text, keys, "string")))

    def _if_name(self, value: Column, keys: Sequence[str]) -> Column:
        is_type_ambiguous = value.rlike(r"\A(?:[\[{]|true\z|false\z)")
        is_string = _is_string(_parse_at_path(self.text, keys, "variant"))
        return when((value != "") & (~is_type_ambiguous | is_string), value)


def _parse_strict(text: Column, fields: str, as_array: bool) -> Column:
    """Parse a complete document with no type mismatches in a single pass (the fast path).

    The sentinel follows the input as the second element of a wrapper array, so input that closes
    the array early leaves the sentinel outside it and is rejected.
    """
    dtype = f"struct<{fields}, {_END_SENTINEL} boolean>"
    sentinel = f'{{"{_END_SENTINEL}": true}}'
    if as_array:
        dtype = f"array<{dtype}>"
        sentinel = f"[{sentinel}]"

    def drop_sentinel(record: Column) -> Column:
        return record.dropFields(_END_SENTINEL)

    def extract_document(parsed: Column) -> Column:
        payload, trailer = (get(parsed[_END_SENTINEL], index) for index in (0, 1))
        is_complete = (get(trailer, 0) if as_array else trailer)[_END_SENTINEL]
        value = (
            transform(payload, drop_sentinel) if as_array else drop_sentinel(payload)
        )
        return when(is_complete & parsed["flawed"].isNull(), value)

    wrapped = concat(lit(f'{{"{_END_SENTINEL}": ['), text, lit(f", {sentinel}]}}"))
    schema = f"{_END_SENTINEL} array<{dtype}>, flawed string"
    options = {**_STANDARD_JSON, "columnNameOfCorruptRecord": "flawed"}
    return _evaluate_once(from_json(wrapped, schema, options), extract_document)


def _parse_at_path(text: Column, keys: Sequence[str], dtype: str) -> Column:
    """Parse only the value at a nested key path."""
    schema = reduce(
        lambda inner, key: f"struct<`{key}`: {inner}>", reversed(keys), dtype
    )
    return JsonObject(text, parse(text, schema)).field(*keys)


def _is_string(variant: Column) -> Column:
    return schema_of_variant(variant).eqNullSafe("STRING")


def _restore_json_elements(
    elements: Column, text: Column, keys: Sequence[str]
) -> Column:
    """Restore the JSON nulls and string quotes lost when parsing an array as `array<string>`."""

    def restore_element(element: Column, variant: Column) -> Column:
        quoted = btrim(to_json(array(element)), lit("[]"))
        return when(element.isNull() | _is_string(variant), quoted).otherwise(element)

    all_objects = forall(elements, lambda e: e.startswith("{")) & ~text.contains('"{')
    restored = zip_with(
        elements, _parse_at_path(text, keys, "array<variant>"), restore_element
    )
    return when(all_objects, elements).otherwise(restored)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once however often it is referenced."""
    return transform(array(expr), func)[0]
