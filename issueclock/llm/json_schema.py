"""JSON Schema validation in Spark SQL, with the schema supplied as a column.

The supported keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``,
``maxLength``, ``pattern``, ``minItems``, ``maxItems``, ``items``, ``required``, ``properties`` and
``additionalProperties``, at any depth. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_like,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from issueclock.llm.columns import bind

# JSON type by the first character of the serialized value. Any other character starts a number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def field(value: Column, name: str, data_type: str = "variant") -> Column:
    """Extract a field of a variant object, or null if missing or not castable to ``data_type``."""
    return try_variant_get(value, f"$.{name}", data_type)


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a variant schema; return sorted errors like ``$.limit: maximum``.

    The value is traversed breadth-first with a list of pending nodes. The schema's nesting depth
    cannot exceed its number of opening braces, which bounds the traversal.
    """

    def validate_level(state: Column, _: Column) -> Column:
        return _make_state(
            flatten(transform(state["parts"], _child_nodes)),
            concat(state["faults"], flatten(transform(state["parts"], _validate_node))),
        )

    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    initial = _make_state(
        array(_make_node(lit("$"), value, schema)), array().cast("array<string>")
    )
    return aggregate(
        levels, initial, validate_level, lambda state: sort_array(state["faults"])
    )


def _make_state(nodes: Column, violations: Column) -> Column:
    return struct(nodes.alias("parts"), violations.alias("faults"))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("rule"))


def _child_nodes(part: Column) -> Column:
    path = part["path"]
    value = part["value"]
    schema = part["rule"]

    def make_property_node(entry: Column) -> Column:
        declared = try_element_at(
            field(schema, "properties", "map<string, variant>"), entry["key"]
        )
        subschema = coalesce(declared, field(schema, "additionalProperties"))
        return _make_node(concat_ws(".", path, entry["key"]), entry["value"], subschema)

    def make_item_node(element: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", path, index), element, field(schema, "items")
        )

    children = coalesce(
        transform(
            map_entries(value.try_cast("map<string, variant>")), make_property_node
        ),
        transform(value.try_cast("array<variant>"), make_item_node),
        array(),
    )
    return F.filter(children, lambda child: child["rule"].isNotNull())


def _validate_node(part: Column) -> Column:
    return bind(to_json(part["value"]), lambda text: _keyword_violations(part, text))


def _keyword_violations(part: Column, text: Column) -> Column:
    value, schema = part["value"], part["rule"]
    type_map = create_map(
        *[lit(x) for pair in TYPE_BY_FIRST_CHAR.items() for x in pair]
    )
    json_type = coalesce(try_element_at(type_map, left(text, lit(1))), lit("number"))
    number = when(json_type == "number", text.try_cast("double"))
    string = when(json_type == "string", value.try_cast("string"))
    n_items = array_size(value.try_cast("array<variant>"))

    allowed_types = coalesce(
        field(schema, "type", "array<string>"), array(field(schema, "type", "string"))
    )
    actual_types = array(
        json_type, when(number % 1 == 0, "integer").otherwise(json_type)
    )
    enum_values = field(schema, "enum", "array<variant>")
    checks = {
        "not allowed": ~schema.try_cast("boolean"),
        "type": ~arrays_overlap(allowed_types, actual_types),
        "enum": ~exists(enum_values, lambda enum_value: to_json(enum_value) == text),
        "minimum": number < field(schema, "minimum", "double"),
        "maximum": number > field(schema, "maximum", "double"),
        "minLength": length(string) < field(schema, "minLength", "long"),
        "maxLength": length(string) > field(schema, "maxLength", "long"),
        "pattern": ~regexp_like(string, field(schema, "pattern", "string")),
        "minItems": n_items < field(schema, "minItems", "long"),
        "maxItems": n_items > field(schema, "maxItems", "long"),
    }
    value_errors = array(
        *[when(fails, f": {keyword}") for keyword, fails in checks.items()]
    )
    present_keys = map_keys(value.try_cast("map<string, variant>"))
    missing_keys = coalesce(
        array_except(field(schema, "required", "array<string>"), present_keys), array()
    )
    required_errors = transform(
        missing_keys, lambda name: format_string(".%s: required", name)
    )
    errors = F.filter(
        concat(value_errors, required_errors), lambda error: error.isNotNull()
    )
    return transform(errors, lambda error: concat(part["path"], error))
