"""Checking JSON values against JSON Schemas that differ from row to row, with built-in functions alone."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_repeat,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    format_string,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    parse_json,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_variant_get,
    when,
)

from martwright.llm.expressions import bind_once

_NODES_SCHEMA = "array<struct<path string, value variant, schema variant>>"
_DEFINITION_REF_PATTERN = r"^#/(?:\$defs|definitions)/([^/]+)$"
_REJECT_ALL_SCHEMA = '{"anyOf": []}'
_DECIMAL_TYPE = "decimal(38, 12)"


def find_schema_violations(
    value: Column, schema: Column, placeholder: str = ""
) -> Column:
    """How a variant breaks a schema, also a variant: a sorted list of texts such as `$.stops[1].city: type`.

    These keywords apply at any depth: type, enum, const, minimum, maximum, their exclusive forms, multipleOf, the limits
    on length, items and properties, uniqueItems, required, properties, additionalProperties, prefixItems, items, allOf,
    anyOf, and $ref to the root or one of its definitions. oneOf counts as anyOf. An alternative is chosen by its own
    keywords, such as type and required: if just one fits the value is checked against it, and if several do it passes.

    Other keywords are ignored, and a null schema allows everything. A part of the value whose JSON matches the pattern
    `placeholder` stands for something not yet known, and fits any schema.
    """

    def checked(root: Column) -> Column:
        def one_step(state: Column, _: Column) -> Column:
            def visited(known: Column) -> Column:
                below = flatten(
                    transform(known, lambda node: _children(node, root["schema"]))
                )
                found = concat(
                    state["found"], flatten(transform(known, _keyword_violations))
                )
                return struct(below.alias("nodes"), found.alias("found"))

            known = F.filter(
                state["nodes"],
                lambda node: ~_to_json_text(node["value"]).rlike(
                    f"^(?:{placeholder})$"
                ),
            )
            return when(size(state["nodes"]) > 0, bind_once(known, visited)).otherwise(
                state
            )

        start = struct(array(root), array()).cast(
            f"struct<nodes {_NODES_SCHEMA}, found array<string>>"
        )
        steps = array_repeat(lit(0), _max_traversal_steps(root))
        return aggregate(
            steps,
            start,
            one_step,
            lambda state: sort_array(array_distinct(state["found"])),
        )

    return bind_once(_build_node(lit("$"), value, schema), checked)


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _max_traversal_steps(root: Column) -> Column:
    """Each step enters another of the schema's objects. Through $ref it may meet them again at each level of a value."""

    def steps(schema: Column) -> Column:
        levels = when(
            schema.contains('"$ref"'),
            regexp_count(_to_json_text(root["value"]), lit(r"[\[{]")),
        ).otherwise(0)
        return coalesce(regexp_count(schema, lit(r"\{")) * (levels + 1), lit(0))

    return bind_once(to_json(root["schema"]), steps)


def _get_keyword(schema: Column, name: str, kind: str = "variant") -> Column:
    return try_variant_get(schema, f"$.{name}", kind)


def _keyword_violations(node: Column) -> Column:
    """What a node's value breaks by itself. A keyword comes first in each comparison, so an absent one costs nothing."""
    value = node["value"]
    keyword = partial(_get_keyword, node["schema"])

    def limit(name: str) -> Column:
        return to_json(keyword(name)).try_cast("double")

    def broken(text: Column) -> Column:
        kind = _json_type(text)
        number = when(kind == "number", text.try_cast("double"))
        length = when(kind == "string", F.length(value.try_cast("string")))
        items = array_size(_array_elements(value))
        names = map_keys(_object_members(value))
        types = coalesce(
            keyword("type", "array<string>"), split(keyword("type", "string"), ",")
        )
        declared = coalesce(
            map_keys(keyword("properties", "map<string, variant>")), array()
        )
        undeclared = array_size(array_except(names, declared))
        distinct = array_size(
            array_distinct(transform(_array_elements(value), _to_json_text))
        )
        remainder = try_mod(
            when(kind == "number", text.try_cast(_DECIMAL_TYPE)),
            keyword("multipleOf", _DECIMAL_TYPE),
        )
        fails = {
            "type": ~arrays_overlap(
                types, array(kind, when(number % 1 == 0, "integer").otherwise(kind))
            ),
            "enum": ~exists(
                keyword("enum", "array<variant>"),
                lambda option: _to_json_text(option) == text,
            ),
            "const": to_json(keyword("const")) != text,
            "minimum": limit("minimum") > number,
            "maximum": limit("maximum") < number,
            "exclusiveMinimum": limit("exclusiveMinimum") >= number,
            "exclusiveMaximum": limit("exclusiveMaximum") <= number,
            "multipleOf": remainder != 0,
            "minLength": limit("minLength") > length,
            "maxLength": limit("maxLength") < length,
            "minItems": limit("minItems") > items,
            "maxItems": limit("maxItems") < items,
            "uniqueItems": when(keyword("uniqueItems", "boolean"), distinct < items),
            "minProperties": limit("minProperties") > array_size(names),
            "maxProperties": limit("maxProperties") < array_size(names),
            "required": array_size(
                array_except(keyword("required", "array<string>"), names)
            )
            > 0,
            "additionalProperties": when(
                ~keyword("additionalProperties", "boolean"), undeclared > 0
            ),
            "anyOf": array_size(keyword("anyOf", "array<variant>")) == 0,
        }
        findings = (
            when(failed, concat(node["path"], lit(f": {name}")))
            for name, failed in fails.items()
        )
        return F.filter(array(*findings), lambda finding: finding.isNotNull())

    return bind_once(_to_json_text(value), broken)


def _children(node: Column, root_schema: Column) -> Column:
    """What else a node's schema asks: of the members or elements of its value, and of the value under other schemas."""
    path = node["path"]
    value = node["value"]
    keyword = partial(_get_keyword, node["schema"])

    def member(entry: Column) -> Column:
        declared = try_element_at(
            keyword("properties", "map<string, variant>"), entry["key"]
        )
        schema = coalesce(declared, keyword("additionalProperties"))
        return _build_node(concat(path, lit("."), entry["key"]), entry["value"], schema)

    def element(item: Column, index: Column) -> Column:
        schema = coalesce(
            get(keyword("prefixItems", "array<variant>"), index), keyword("items")
        )
        return _build_node(concat(path, format_string("[%d]", index)), item, schema)

    def itself(schema: Column) -> Column:
        return _build_node(path, value, schema)

    lists = (
        coalesce(
            transform(map_entries(_object_members(value)), member),
            transform(_array_elements(value), element),
        ),
        transform(keyword("allOf", "array<variant>"), itself),
        array(
            itself(_resolve_ref(keyword("$ref", "string"), root_schema)),
            itself(_select_alternative(node)),
        ),
    )
    return F.filter(
        flatten(array_compact(array(*lists))), lambda each: each["schema"].isNotNull()
    )


def _resolve_ref(reference: Column, root_schema: Column) -> Column:
    definitions = coalesce(
        *(
            _get_keyword(root_schema, name, "map<string, variant>")
            for name in ("$defs", "definitions")
        )
    )
    defined = try_element_at(
        definitions, regexp_extract(reference, _DEFINITION_REF_PATTERN, 1)
    )
    return when(reference == "#", root_schema).when(
        reference.rlike(_DEFINITION_REF_PATTERN), defined
    )


def _select_alternative(node: Column) -> Column:
    """The only alternative that fits the value; a schema that allows nothing if none does, and null if several do."""

    def fits(schema: Column) -> Column:
        return (
            size(
                bind_once(
                    _build_node(node["path"], node["value"], schema),
                    _keyword_violations,
                )
            )
            == 0
        )

    def chosen(fitting: Column) -> Column:
        count = array_size(fitting)
        return when(count == 0, parse_json(lit(_REJECT_ALL_SCHEMA))).when(
            count == 1, get(fitting, 0)
        )

    alternatives = coalesce(
        *(
            _get_keyword(node["schema"], name, "array<variant>")
            for name in ("anyOf", "oneOf")
        )
    )
    return bind_once(F.filter(alternatives, fits), chosen)


def _to_json_text(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _json_type(text: Column) -> Column:
    by_first = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    types = map_from_arrays(lit(list(by_first)), lit(list(by_first.values())))
    return coalesce(try_element_at(types, substring(text, 1, 1)), lit("number"))


def _object_members(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _array_elements(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")
