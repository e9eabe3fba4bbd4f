"""Conversion of raw chat turns with tool use into ordered, validated, canonical JSON.

An assistant turn may contain calls, each as ``<tool_call>{"id": ..., "name": ..., "arguments": ...,
"depends_on": [ids]}</tool_call>``. A turn with role ``tool`` is one result, as ``{"tool_call_id":
..., "content": ...}``. Arguments may be an object or a JSON string that encodes one.

Invalid messages are never dropped. Each validation error is listed in the message's ``problems``:
``malformed_call``, ``malformed_result``, ``duplicate_call``, ``duplicate_result``,
``missing_result``, ``orphan_result``, ``unknown_dependency``, ``circular_dependency``,
``unknown_tool``, ``malformed_arguments``, ``unplaced``, or a path and the violated schema keyword.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    lit,
    octet_length,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from issueclock.llm.json_schema import field, find_violations
from issueclock.llm.scratch import ScratchDir, stored

TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
CALL_KEY = ["conv_id", "call_id"]
PART_KEY = ["conv_id", "part"]
TURNS_PER_PART = 256
MESSAGES_PER_PART = 10_000
MAX_BROADCAST_BYTES = 8 << 20
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def link_tool_calls(turns_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``tools_df`` has each tool's
    ``name`` and the JSON Schema of its ``parameters``. Other columns are ignored. The output has
    ``conv_id``, ``kind`` (``text``, ``call`` or ``result``), ``message`` (compact JSON with sorted
    keys), ``problems`` and ``order``.

    Sorting a conversation by ``order`` preserves turn order, except that a result directly follows
    its call, and a call comes after the results it depends on. A call that is in, or downstream of,
    a dependency cycle keeps its original position.

    Rows are deduplicated on all four input columns, and ties on turn number are broken by a hash.
    If several calls or results share an id, only the first is linked. A null role or text stays
    null. A row with a null ``conv_id`` or ``turn`` is flagged ``unplaced``, treated as text and
    never linked.
    """
    entries_df = _parse_turns(turns_df.select("conv_id", "turn", "role", "text"))
    json = col("json")
    is_call = col("kind") == "call"
    ids = field(json, "id", "string"), field(json, "tool_call_id", "string")
    metadata_cols = {
        "call_id": when(is_call, ids[0]).otherwise(ids[1]),
        "name": when(is_call, field(json, "name", "string")),
        "needs": when(is_call, field(json, "depends_on", "array<string>")),
    }
    parsed_df = (
        entries_df.filter("kind != 'text'")
        .distinct()
        .withColumn("json", try_parse_json("body"))
    )
    tool_entries_df = stored(
        parsed_df.withColumns(metadata_cols).drop("json"), "tool-traffic"
    )
    with ScratchDir(turns_df.sparkSession, "tool-calls") as scratch:
        links_df = stored(
            _match_calls_to_results(tool_entries_df, scratch), "tool-links"
        )
    linked_df = tool_entries_df.filter("call_id IS NOT NULL").join(
        links_df.hint("shuffle_hash"), CALL_KEY
    )
    linked_df = linked_df.withColumn("json", try_parse_json("body"))

    is_unplaced = col("conv_id").isNull() | col("place.turn").isNull()
    malformed_flag = concat(lit("malformed_"), "kind")
    return (
        _build_verbatim_messages(
            entries_df.filter("kind = 'text'").distinct(),
            _collect_flags(unplaced=is_unplaced),
        )
        .union(
            _build_verbatim_messages(
                tool_entries_df.filter("call_id IS NULL"), array(malformed_flag)
            )
        )
        .union(_build_call_messages(linked_df.filter(is_call), tools_df))
        .union(_build_result_messages(linked_df.filter(~is_call)))
    )


def format_transcripts(
    messages_df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Aggregate linked messages into one JSON ``transcript`` per ``conv_id`` and ``part``.

    A part spans ``turns_per_part`` turn numbers, so no conversation has to fit in one row, and a
    result is always in the same part as its call. Also returns ``first_turn``, ``n_messages``,
    ``n_calls``, the distinct ``problems``, and ``is_valid``, which is true if there are none.

    Each unplaced message gets its own row with a null part. A part with more than
    ``messages_per_part`` messages, e.g. when many chats share an id, is flagged ``overcrowded`` and
    split into one row per turn.
    """
    turn = col("order.anchor.turn")
    tiebreaker = col("order.anchor.tie")
    part = when(col("conv_id").isNotNull(), floor(turn / turns_per_part))
    with_part_df = messages_df.select(
        "conv_id", part.alias("part"), "kind", "message", "problems", "order"
    )
    size_flags_df = with_part_df.groupBy(*PART_KEY).agg(
        (count_distinct("order") > messages_per_part).alias("crowded")
    )
    flagged_df = with_part_df.join(
        stored(size_flags_df.filter("crowded"), "crowded-parts"), PART_KEY, "left"
    )
    split_key = when(col("part").isNull() | col("crowded"), struct(turn, tiebreaker))
    aggregated_df = flagged_df.groupBy(*PART_KEY, "crowded", split_key).agg(
        F.min(turn).alias("first_turn"),
        sort_array(collect_list(struct("order", "message")))["message"].alias(
            "messages"
        ),
        count_if(col("kind") == "call").alias("n_calls"),
        flatten(collect_set("problems")).alias("problems"),
    )
    problems = sort_array(
        array_union("problems", _collect_flags(overcrowded=col("crowded")))
    )
    return aggregated_df.select(
        *PART_KEY,
        "first_turn",
        format_string('{"messages":[%s]}', array_join("messages", ",")).alias(
            "transcript"
        ),
        size("messages").cast("long").alias("n_messages"),
        "n_calls",
        problems.alias("problems"),
        (size(problems) == 0).alias("is_valid"),
    )


def _parse_turns(turns_df: DataFrame) -> DataFrame:
    """Split turns into text, call and result rows, with a ``place`` unique per conversation."""
    role = when(col("conv_id").isNotNull() & col("turn").isNotNull(), col("role"))
    plain_text = regexp_replace(
        regexp_replace("text", TOOL_CALL_PATTERN, ""), r"\A\s+|(?<!\s)\s++\z", ""
    )
    has_calls = coalesce(
        (role == "assistant") & col("text").contains("<tool_call>"), lit(False)
    )
    bodies = when(
        has_calls,
        concat(array(plain_text), regexp_extract_all("text", lit(TOOL_CALL_PATTERN))),
    )
    exploded_df = turns_df.select(
        "*",
        xxhash64(to_json(struct("role", "text"))).alias("tie"),
        has_calls.alias("calling"),
        posexplode(bodies.otherwise(array("text"))).alias("index", "body"),
    )
    kind = (
        when(col("index") > 0, "call").when(role == "tool", "result").otherwise("text")
    )
    return exploded_df.filter("NOT calling OR index > 0 OR body != ''").select(
        "conv_id",
        struct("turn", "tie", "index").alias("place"),
        "role",
        kind.alias("kind"),
        "body",
    )


def _match_calls_to_results(
    tool_entries_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each call id's first call and first result positions, and its dependency ordering."""
    with_id_df = tool_entries_df.filter("call_id IS NOT NULL")
    first_call = F.min(struct("place", "name", "needs")).alias("first")
    calls_df = with_id_df.filter("kind = 'call'").groupBy(*CALL_KEY).agg(first_call)
    calls_df = scratch.save(
        calls_df.select(*CALL_KEY, "first.*").toDF(*CALL_KEY, "called", "tool", "needs")
    )
    results_df = (
        with_id_df.filter("kind = 'result'")
        .groupBy(*CALL_KEY)
        .agg(F.min("place").alias("answered"))
    )

    positions_df = calls_df.selectExpr("conv_id", "call_id AS need", "called AS needed")
    deps_df = calls_df.select(
        *CALL_KEY, "called", explode(array_distinct("needs")).alias("need")
    )
    deps_df = scratch.save(deps_df.join(positions_df, ["conv_id", "need"], "left"))
    unresolved_df = (
        deps_df.filter("needed IS NULL")
        .select(*CALL_KEY, lit(True).alias("unmet"))
        .distinct()
    )
    deferred_df = _find_deferred_calls(deps_df.filter("needed IS NOT NULL"), scratch)
    return (
        calls_df.drop("needs")
        .join(deferred_df.drop("chain"), CALL_KEY, "left")
        .join(unresolved_df, CALL_KEY, "left")
        .join(results_df.hint("shuffle_hash"), CALL_KEY, "full")
    )


def _find_deferred_calls(deps_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find calls that depend on a later call at ``anchor``, via a ``chain`` of ``depth`` calls.

    Only out-of-order dependencies defer a call, so the iteration count is one more than the longest
    chain of deferred calls. A call that appears in its own chain is flagged ``circular``.
    """
    candidates_df = deps_df.selectExpr(
        "*", "false AS circular", "needed AS anchor", "array(need) AS chain"
    )
    deferred_df = None
    while True:
        is_circular = col("circular") | array_contains("chain", col("call_id"))
        deferral = struct(
            is_circular.alias("circular"),
            when(~is_circular, col("anchor")).alias("anchor"),
            when(~is_circular, size("chain")).alias("depth"),
            when(~is_circular, col("chain")).alias("chain"),
        )
        blocked_df = candidates_df.filter(is_circular | (col("anchor") > col("called")))
        latest_df = blocked_df.groupBy(*CALL_KEY).agg(F.max(deferral).alias("wait"))
        previous_df = deferred_df
        deferred_df = scratch.save(latest_df.select(*CALL_KEY, "wait.*"))
        if (
            deferred_df if previous_df is None else deferred_df.subtract(previous_df)
        ).isEmpty():
            return deferred_df
        candidates_df = deps_df.join(
            deferred_df.withColumnRenamed("call_id", "need"),
            ["conv_id", "need"],
            "left",
        ).withColumns(
            {
                "circular": coalesce("circular", lit(False)),
                "anchor": coalesce("anchor", "needed"),
                "chain": array_append(coalesce("chain", array()), col("need")),
            }
        )


def _build_call_messages(calls_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    registry_df = tools_df.groupBy("name").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("schema")
    )
    registry_bytes = (
        registry_df.agg(F.sum(octet_length("schema") + octet_length("name"))).first()[0]
        or 0
    )
    raw_arguments = field(col("json"), "arguments")
    arguments = try_parse_json(coalesce(raw_arguments.try_cast("string"), lit("{}")))
    with_schema_df = calls_df.join(
        (
            broadcast(registry_df)
            if registry_bytes <= MAX_BROADCAST_BYTES
            else registry_df
        ),
        "name",
        "left",
    ).withColumn("arguments", arguments)

    is_first = col("place") == col("called")
    call = _sorted_struct(
        arguments=coalesce("arguments", raw_arguments),
        depends_on=sort_array(array_distinct(coalesce("needs", array()))),
        id=col("call_id"),
        name=col("name"),
    )
    error_flags = _collect_flags(
        duplicate_call=~is_first,
        missing_result=is_first & col("answered").isNull(),
        unknown_dependency=is_first & col("unmet"),
        circular_dependency=is_first & col("circular"),
        unknown_tool=col("schema").isNull(),
        malformed_arguments=col("arguments").isNull(),
    )
    can_validate = col("schema").isNotNull() & col("arguments").isNotNull()
    violations = when(
        can_validate, find_violations(col("arguments"), parse_json("schema"))
    )
    problems = concat(error_flags, violations.otherwise(array()))
    return _build_messages(
        with_schema_df,
        _sorted_struct(role=col("role"), tool_call=call),
        problems,
        is_first,
    )


def _build_result_messages(results_df: DataFrame) -> DataFrame:
    is_first = col("place") == col("answered")
    has_call = col("called").isNotNull()
    message = _sorted_struct(
        content=field(col("json"), "content"),
        name=col("tool"),
        role=col("role"),
        tool_call_id=col("call_id"),
    )
    problems = _collect_flags(duplicate_result=~is_first, orphan_result=~has_call)
    return _build_messages(results_df, message, problems, is_first & has_call)


def _build_verbatim_messages(entries_df: DataFrame, problems: Column) -> DataFrame:
    return _build_messages(
        entries_df, _sorted_struct(content=col("body"), role=col("role")), problems
    )


def _build_messages(
    entries_df: DataFrame,
    message: Column,
    problems: Column,
    is_linked: Column | None = None,
) -> DataFrame:
    """Build message rows. Linked entries sort with their call; others keep their own position."""
    order_template = "named_struct('anchor', {}, 'depth', {}, 'place', {}, 'is_result', kind = 'result')"
    order = expr(order_template.format("place", 0, "place"))
    if is_linked is not None:
        call_order = order_template.format(
            "coalesce(anchor, called)", "coalesce(depth, 0)", "called"
        )
        order = when(is_linked, expr(call_order)).otherwise(order)
    return entries_df.select(
        "conv_id",
        "kind",
        to_json(message, KEEP_NULLS_OPTIONS).alias("message"),
        problems.alias("problems"),
        order.alias("order"),
    )


def _sorted_struct(**fields: Column) -> Column:
    return struct(*[fields[name].alias(name) for name in sorted(fields)])


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
