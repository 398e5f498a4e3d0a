"""Format tool-use conversations: link calls to their results, then order, validate and serialise them as JSON.

Uses only native Spark expressions, and no step requires a whole conversation to fit in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotterlake.llm.expressions import let, true_condition_names
from blotterlake.llm.json_schema import find_schema_violations
from blotterlake.operators.frames import union_by_name, align_to_schema
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.sources.scratch import materialise_to_parquet

CALL_TYPE = "struct<id string, name string, arguments string, depends_on array<string>>"
MESSAGE_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls array<{CALL_TYPE}>, tool_call_id string"
TOOL_SCHEMA = "name string, parameters string"


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Split messages into text, call and result events, assign their causal order and validate them.

    Messages are ordered by turn. The calls within a message are topologically sorted into layers: a call
    comes after the calls it ``depends_on`` and their results. A result is placed directly after its call's
    layer, regardless of where it was logged.

    Invalid events are kept and flagged in ``problems``. A call may have ``no_id``,
    ``reused_id``, ``no_result``, ``unknown_tool``, ``malformed_arguments``, violations of its tool's schema, and
    an ``unknown_dependency``, ``later_dependency`` or ``cyclic_dependency``; calls in or downstream of a cycle
    sort last in their message. A result may have ``no_call``, in which case it stays at its turn, or be a
    ``repeated_result``. Results for a reused id are linked to its first call. A text may have ``no_role``.

    Duplicate rows produce identical events and are not flagged. Ties within a turn are broken by a content
    hash, and null turns sort last. Rows with a null ``conv_id`` form one conversation, null text is treated as
    empty, and text is never truncated. Other columns are ignored, and empty input gives empty output.

    Args:
        messages: Rows of ``MESSAGE_SCHEMA``; missing columns are null. A message is a result if it has a
            ``tool_call_id`` or the role ``tool``. Arguments are JSON, and null is treated as ``{}``.
        tools: Rows of ``TOOL_SCHEMA``, with a JSON Schema as ``parameters``. For duplicate names, the
            lexicographically greatest schema is used.

    Returns:
        ``conv_id``, the sort key ``place``, ``kind``, ``call_id``, ``problems``, and the event as canonical
        ``json``: compact, with keys sorted at every depth, and with the arguments as an object.
    """
    messages = _add_message_order(messages)
    is_result = F.isnotnull("tool_call_id") | F.col("role").eqNullSafe("tool")
    results = messages.filter(is_result).withColumnRenamed("tool_call_id", "call_id")
    texts = messages.filter(
        ~is_result & ((F.col("text") != "") | (F.size("tool_calls") == 0))
    )
    calls = materialise_to_parquet(_assign_topological_layers(messages))
    id_stats = materialise_to_parquet(_aggregate_by_identifier(calls, results))

    # Join calls against only the invalid identifiers, to avoid shuffling the call arguments.
    is_unmet_dependency = F.isnotnull("first_needed") & F.expr(
        "made IS NULL OR made.logged > first_needed"
    )
    is_invalid = F.expr("n_calls > 1 OR n_results = 0") | is_unmet_dependency
    invalid_ids = Lookup(
        id_stats.filter(is_invalid).drop("first_needed"),
        ["identifier"],
        weight="n_calls",
    )
    call_events = _build_call_events(_add_call_errors(calls, invalid_ids), tools)
    tool_events = materialise_to_parquet(
        call_events.unionByName(
            _build_result_events(_link_results_to_calls(results, id_stats))
        )
    )
    return tool_events.unionByName(_build_text_events(texts))


def serialise_conversations(events: DataFrame, part_events: int = 256) -> DataFrame:
    """Serialise each conversation as canonical JSON, splitting long ones into parts of ``part_events`` events.

    Identical events are deduplicated. Only the sort keys of long conversations are numbered, in a distributed
    scan, and the event payloads are shuffled directly to their part.

    Returns:
        ``conv_id``, the zero-based ``part``, ``n_events``, ``n_calls``, the distinct ``problems`` sorted and
        joined by semicolons, ``valid`` (true if the part has no problems), and the part's ``json``.
    """
    event_counts = (
        events.groupBy("conv_id").count().filter(F.col("count") > part_events)
    )
    long_conversations = Lookup(
        event_counts, ["conv_id"], null_keys_match=True, weight="count"
    )
    sort_keys = long_conversations.join(
        events.select("conv_id", "place"), "left_semi"
    ).distinct()
    numbered = scan_groups(
        sort_keys,
        ["conv_id"],
        ["place"],
        split=True,
        position=RunningAggregate("sum", F.lit(1)),
    )
    later_parts = numbered.selectExpr(
        "conv_id", "place", f"position DIV {part_events:d} AS part"
    ).filter("part > 0")
    with_part = (
        Lookup(later_parts, ["conv_id", "place"], null_keys_match=True)
        .join(events)
        .fillna({"part": 0})
    )

    sorted_events = F.sort_array(
        F.collect_set(F.struct("place", "kind", "problems", "json"))
    ).alias("events")
    problems = F.array_join(
        F.sort_array(F.array_distinct(F.flatten("events.problems"))), "; "
    )
    events_json = F.array_join("events.json", ",")
    return (
        with_part.groupBy("conv_id", "part")
        .agg(sorted_events)
        .select(
            "conv_id",
            "part",
            F.size("events").alias("n_events"),
            F.size(F.filter("events.kind", lambda kind: kind == "call")).alias(
                "n_calls"
            ),
            problems.alias("problems"),
            (problems == "").alias("valid"),
            F.format_string(
                '{"conv_id":%s,"events":[%s],"part":%s}', "conv_id", events_json, "part"
            ).alias("json"),
        )
    )


def _add_message_order(messages: DataFrame) -> DataFrame:
    """Add ``logged``, the sort key of a message within its conversation. Duplicate messages share a key."""
    typed = (
        align_to_schema(messages, MESSAGE_SCHEMA)
        .to(StructType.fromDDL(MESSAGE_SCHEMA))
        .fillna({"text": ""})
    )
    typed = typed.withColumn(
        "tool_calls", F.coalesce(F.array_compact("tool_calls"), F.array())
    )
    digest = F.xxhash64(
        "text", F.to_json(F.struct("role", "tool_calls", "tool_call_id"))
    )
    return typed.withColumn(
        "logged",
        F.struct(F.isnull("turn").alias("unplaced"), "turn", digest.alias("content")),
    )


def _assign_topological_layers(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its ``layer`` assigned by Kahn's algorithm.

    ``needs`` lists unresolved dependencies within the message, and ``elsewhere`` lists those outside it.
    """
    calls = F.col("tool_calls")

    def init_node(call: Column, index: Column) -> Column:
        depends_on = F.sort_array(
            F.array_distinct(F.array_compact(F.coalesce(call.depends_on, F.array())))
        )
        local_deps = F.array_intersect(depends_on, calls.id)
        node = (
            call.withField("depends_on", depends_on)
            .withField("index", index)
            .withField("needs", local_deps)
        )
        return node.withField("elsewhere", F.array_except(depends_on, calls.id))

    def extract_layer(layers: Column, _: Column) -> Column:
        remaining = F.element_at(layers, -1)

        def append_layer(ready: Column) -> Column:
            blocked = F.filter(remaining, lambda call: F.size(call.needs) > 0)
            pending = F.transform(
                blocked,
                lambda call: call.withField(
                    "needs", F.array_except(call.needs, ready.id)
                ),
            )
            updated_layers = F.concat(
                F.slice(layers, 1, F.size(layers) - 1), F.array(ready, pending)
            )
            return F.when(F.size(ready) > 0, updated_layers).otherwise(layers)

        return let(
            F.filter(remaining, lambda call: F.size(call.needs) == 0), append_layer
        )

    node_type = f"{CALL_TYPE.removesuffix('>')}, index int, needs array<string>, elsewhere array<string>>"
    layers = F.aggregate(
        calls,
        F.array(F.transform(calls, init_node)).cast(f"array<array<{node_type}>>"),
        extract_layer,
    )
    layered = messages.filter(F.size(calls) > 0)
    layered = layered.select(
        "conv_id", "logged", F.posexplode(layers).alias("layer", "calls")
    )
    return layered.select(
        "conv_id", "logged", "layer", F.inline("calls")
    ).withColumnRenamed("id", "call_id")


def _aggregate_by_identifier(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate to one row per identifier, so that heavily reused ids cannot cause join fan-out.

    Each row holds the position of the first call (``made``), the first other message that depends on it
    (``first_needed``), and the call and result counts.
    """
    call_refs = calls.selectExpr(
        "conv_id", "call_id", "struct(logged, layer, index) AS made"
    )
    dependency_refs = calls.selectExpr(
        "conv_id", "explode(elsewhere) AS call_id", "logged AS needed"
    )
    result_refs = results.selectExpr("conv_id", "call_id", "logged AS answered")
    all_refs = (
        union_by_name([call_refs, dependency_refs, result_refs])
        .filter("call_id IS NOT NULL")
        .distinct()
    )
    return (
        _add_identifier(all_refs)
        .groupBy("identifier")
        .agg(
            F.min("made").alias("made"),
            F.min("needed").alias("first_needed"),
            F.count("made").alias("n_calls"),
            F.count("answered").alias("n_results"),
        )
    )


def _add_identifier(df: DataFrame) -> DataFrame:
    return df.withColumn("identifier", F.struct("conv_id", "call_id"))


def _link_results_to_calls(results: DataFrame, id_stats: DataFrame) -> DataFrame:
    """Join each result to its identifier's first call position (``made``) and call and result counts."""
    return _add_identifier(results).join(
        id_stats.hint("shuffle_hash"), "identifier", "left"
    )


def _add_call_errors(calls: DataFrame, invalid_ids: Lookup) -> DataFrame:
    """Add call and result counts to calls with an invalid identifier, and flag unknown or later dependencies."""
    call_key = F.struct("conv_id", "logged", "index").alias("call")
    dependencies = _add_identifier(
        calls.select("conv_id", call_key, F.explode("elsewhere").alias("call_id"))
    )
    unmet_deps = (
        invalid_ids.join(dependencies, "inner")
        .filter("made IS NULL OR made.logged > call.logged")
        .groupBy("call")
        .agg(
            F.bool_or(F.isnull("made")).alias("needs_unknown"),
            F.bool_or(F.isnotnull("made")).alias("needs_later"),
        )
    )
    return Lookup(unmet_deps, ["call"]).join(
        invalid_ids.join(_add_identifier(calls)).withColumn("call", call_key)
    )


def _build_call_events(calls: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )
    schemas = schemas.withColumn("schema", F.try_parse_json("parameters"))
    parsed_args = F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    args_object = F.when(
        F.isnull("arguments") | F.col("arguments").rlike(r"^\s*\{"), parsed_args
    )
    calls = Lookup(schemas, ["name"]).join(calls).withColumn("parsed", args_object)
    problems = true_condition_names(
        no_id=F.isnull("call_id"),
        reused_id=F.col("n_calls") > 1,
        no_result=F.isnull("call_id") | (F.col("n_results") == 0),
        unknown_tool=F.isnull("parameters"),
        malformed_arguments=F.isnull("parsed"),
        unknown_dependency=F.col("needs_unknown"),
        later_dependency=F.col("needs_later"),
        cyclic_dependency=F.size("needs") > 0,
    )
    json = _canonical_json(
        role=F.lit("assistant"),
        call_id=F.col("call_id"),
        name=F.col("name"),
        arguments=F.col("parsed"),
        raw_arguments=F.when(F.isnull("parsed"), F.col("arguments")),
        depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
    )
    problems = F.concat(
        problems, find_schema_violations(F.col("parsed"), F.col("schema"))
    )
    return _build_events(
        calls,
        "call",
        _event_sort_key("logged", "layer", "false", "index"),
        problems,
        json,
    )


def _build_result_events(results: DataFrame) -> DataFrame:
    problems = true_condition_names(
        no_call=F.isnull("made"),
        repeated_result=F.expr("n_results > greatest(n_calls, 1)"),
    )
    json = _canonical_json(
        role=F.lit("tool"), call_id=F.col("call_id"), content=F.col("text")
    )
    sort_key = _event_sort_key(
        "coalesce(made.logged, logged)", "made.layer", "true", "made.index"
    )
    return _build_events(results, "result", sort_key, problems, json)


def _build_text_events(texts: DataFrame) -> DataFrame:
    json = _canonical_json(role=F.col("role"), content=F.col("text"))
    sort_key = _event_sort_key("logged", "int(NULL)", "false", "0")
    problems = true_condition_names(no_role=F.isnull("role"))
    return _build_events(
        texts.withColumn("call_id", F.lit(None)), "text", sort_key, problems, json
    )


def _build_events(
    df: DataFrame, kind: str, sort_key: Column, problems: Column, json: Column
) -> DataFrame:
    event_columns = {
        "kind": F.lit(kind),
        "place": sort_key,
        "problems": problems,
        "json": json,
    }
    return df.select(
        "conv_id",
        "call_id",
        *(column.alias(name) for name, column in event_columns.items()),
    )


def _event_sort_key(message: str, layer: str, is_result: str, index: str) -> Column:
    """Build a key that totally orders a conversation's events. A message's text has a null layer, so it sorts first."""
    return F.expr(
        f"struct({message} AS message, {layer} AS layer, {is_result} AS is_result, {index} AS index, logged)"
    )


def _canonical_json(**fields: Column) -> Column:
    """Serialise fields as a JSON object with sorted keys, omitting nulls. Variants already have sorted keys."""
    return F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )
