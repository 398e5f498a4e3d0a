"""Validate JSON values against per-row JSON Schemas using only native Spark expressions.

These keywords are checked at any depth: ``type``, ``enum``, ``const``, ``properties``, ``required``,
``additionalProperties``, ``items``, and the bounds below. Others are ignored.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotterlake.llm.expressions import let

# Maps the first character of a serialised value to its JSON type. Any other character indicates a number.
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Maps each range or length keyword to the type it applies to and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}

# Sentinel keyword representing the boolean schema ``false``.
_FALSE_SCHEMA_KEYWORD = "unexpected"

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return a sorted array of schema violations, such as ``$.limit: maximum``.

    The value and schema are both variants and are traversed together, breadth first. The number of opening
    braces in the schema bounds its depth and sets the iteration count. A null value or schema has no violations.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.concat(
            state.found, F.flatten(F.transform(state.nodes, _violated_keywords))
        )
        return F.struct(
            F.flatten(F.transform(state.nodes, _child_nodes)).alias("nodes"),
            violations.alias("found"),
        )

    root = F.array_compact(F.array(_build_node(F.lit("$"), value, schema)))
    initial_state = F.struct(
        root.alias("nodes"), F.array().cast("array<string>").alias("found")
    )
    levels = F.sequence(
        F.lit(0), F.coalesce(F.regexp_count(F.to_json(schema), F.lit(r"\{")), F.lit(0))
    )
    state_type = f"struct<nodes array<struct<path string, value variant, keywords {_OBJECT}>>, found array<string>>"
    return F.aggregate(
        levels,
        initial_state.cast(state_type),
        validate_level,
        lambda state: F.sort_array(state.found),
    )


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    """Build a struct of the path, value and schema ``keywords``, or null if the value or schema is null."""
    is_false_schema = _try_cast_variant(schema, "boolean") == F.lit(False)
    keywords = F.when(
        is_false_schema, F.create_map(F.lit(_FALSE_SCHEMA_KEYWORD), F.lit(None))
    ).otherwise(_try_cast_variant(schema, _OBJECT))
    node = F.struct(
        path.alias("path"), value.alias("value"), keywords.alias("keywords")
    )
    return F.when(value.isNotNull() & schema.isNotNull(), node)


def _try_cast_variant(variant: Column, data_type: str) -> Column:
    return F.try_variant_get(variant, "$", data_type)


def _child_nodes(node: Column) -> Column:
    def build_property_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _try_cast_variant(node.keywords["properties"], _OBJECT), entry.key
        )
        schema = F.coalesce(declared_schema, node.keywords["additionalProperties"])
        return let(
            schema,
            lambda child_schema: _build_node(
                F.concat(node.path, F.lit("."), entry.key), entry.value, child_schema
            ),
        )

    def build_item_node(value: Column, index: Column) -> Column:
        return _build_node(
            F.concat(node.path, F.lit("["), index.cast("string"), F.lit("]")),
            value,
            node.keywords["items"],
        )

    property_nodes = F.transform(
        F.map_entries(_try_cast_variant(node.value, _OBJECT)), build_property_node
    )
    return F.array_compact(
        F.coalesce(
            property_nodes,
            F.transform(_try_cast_variant(node.value, _ARRAY), build_item_node),
            F.array(),
        )
    )


def _violated_keywords(node: Column) -> Column:
    """Return the node's violation messages, evaluating only the keywords present in its schema."""
    value_json = F.to_json(node.value)
    type_map = F.create_map(
        *(F.lit(literal) for entry in _TYPES.items() for literal in entry)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(value_json, 1, 1)), F.lit("number")
    )
    sizes = {
        "number": F.when(
            json_type == "number", _try_cast_variant(node.value, "double")
        ),
        "string": F.when(
            json_type == "string", F.length(_try_cast_variant(node.value, "string"))
        ),
        "array": F.array_size(_try_cast_variant(node.value, _ARRAY)),
    }

    def has_type(name: Column) -> Column:
        return F.when(name == "integer", (sizes["number"] % 1).eqNullSafe(0)).otherwise(
            name == json_type
        )

    def is_violated(keyword: Column, constraint: Column) -> Column:
        type_names = F.coalesce(
            _try_cast_variant(constraint, "array<string>"),
            F.array(_try_cast_variant(constraint, "string")),
        )
        violated = (
            F.when(keyword == "type", ~F.exists(type_names, has_type))
            .when(
                keyword == "enum",
                ~F.exists(
                    _try_cast_variant(constraint, _ARRAY),
                    lambda allowed: F.to_json(allowed) == value_json,
                ),
            )
            .when(keyword == "const", F.to_json(constraint) != value_json)
            .when(keyword == _FALSE_SCHEMA_KEYWORD, F.isnull(constraint))
        )
        for name, (bounded_type, violates_bound) in _BOUNDS.items():
            violated = violated.when(
                keyword == name,
                violates_bound(
                    sizes[bounded_type], _try_cast_variant(constraint, "double")
                ),
            )
        return violated

    failed_keywords = F.map_keys(F.map_filter(node.keywords, is_violated))
    missing_keys = F.array_except(
        _try_cast_variant(node.keywords["required"], "array<string>"),
        F.map_keys(_try_cast_variant(node.value, _OBJECT)),
    )
    return F.concat(
        F.transform(
            F.coalesce(failed_keywords, F.array()),
            lambda name: F.format_string("%s: %s", node.path, name),
        ),
        F.transform(
            F.coalesce(missing_keys, F.array()),
            lambda key: F.format_string("%s.%s: required", node.path, key),
        ),
    )
