"""Convert logged tool-use conversations to canonical JSON for training. No Python runs on the executors.

Messages are rows of (conv_id, turn, role, text). Assistant text may contain tool calls, each written as
`<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`. The text of a `tool` message is a result,
`{"tool_call_id": ..., "content": ...}`. A call may use `{"$ref": id}` anywhere in its arguments to reference another
call's result. Tools are rows of (name, parameters), where parameters is a JSON Schema.

Canonical JSON has sorted keys, no whitespace, and no redundant escapes or trailing zeros.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    floor,
    forall,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.expressions import bind_once
from martwright.llm.json_schema import find_schema_violations
from martwright.operators.joins import lookup
from martwright.operators.ranking import with_row_numbers
from martwright.operators.sieve import BloomFilter
from martwright.sources.scratch import materialize

_CALL_BLOCK = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_REFERENCE = r'\{"\$ref":("(?:[^"\\]++|\\.)*+"|[0-9]+)\}'
_TEXT_WAVE, _CYCLE_WAVE = -1, 2**31 - 1
_CALL_JOIN_KEYS = ["conv_id", "id"]
_TURN_KEY_COLUMNS = ["conv_id", "turn", "turn_hash"]


def format_conversations(
    messages: DataFrame, tools: DataFrame, part_bytes: int = 1 << 22
) -> DataFrame:
    """Return one row per conversation: `conv_id`, `part`, `transcript`, `n_messages`, `n_calls` and `faults`.

    `transcript` is `{"messages": [...]}` with the ordered messages from `link_tool_calls`, and `faults` lists their
    distinct faults. Conversations with more than `part_bytes` of text are split across rows with increasing `part`, so
    that each row fits in a task. Messages are never split, and a call always stays in the same part as its result.

    Duplicate rows count once and extra columns are ignored. Empty input produces empty output.
    """
    linked = link_tool_calls(messages, tools).select(
        "*", "order.turn", "order.turn_hash"
    )
    with_parts = lookup(
        linked,
        _assign_overflow_parts(_select_turns(messages), part_bytes),
        _TURN_KEY_COLUMNS,
        match_nulls=True,
    )
    entries = sort_array(
        collect_set(struct("order", "message", "is_call", "faults"))
    ).alias("entries")
    grouped = with_parts.groupBy("conv_id", coalesce("part", lit(0)).alias("part")).agg(
        entries
    )
    return grouped.select(
        "conv_id",
        "part",
        concat(
            lit('{"messages":['), array_join("entries.message", ","), lit("]}")
        ).alias("transcript"),
        size("entries").alias("n_messages"),
        size(array_remove("entries.is_call", False)).alias("n_calls"),
        sort_array(array_distinct(flatten("entries.faults"))).alias("faults"),
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, call and result: `conv_id`, `order`, `message` (JSON), `is_call` and `faults`.

    Turn order is preserved. Within a turn, text comes first, then calls in dependency order, each followed by its
    result regardless of where that was logged. Null turns sort first, messages in the same turn are ordered by hash,
    and a null `conv_id` is treated as a regular conversation. A null role or text stays null.

    Invalid records are flagged, never dropped. Call faults are `malformed_call`, `duplicate_call`, `unanswered_call`,
    `unknown_tool`, `invalid_arguments` (followed by the violation), `circular_reference` and `dangling_reference` (the
    referenced call is missing or in a later turn). Results flagged `malformed_result`, `orphan_result` or
    `duplicate_result` stay where they were logged. If a tool has several schemas, the lexicographically first is used.
    """
    turns = _select_turns(messages)
    calls = materialize(_parse_calls(turns))
    results = _parse_results(turns)
    tool_events = _validate_calls(calls, tools).unionByName(
        results, allowMissingColumns=True
    )
    linked = lookup(
        tool_events,
        _build_call_result_index(calls, results).hint("shuffle_hash"),
        _CALL_JOIN_KEYS,
        match_nulls=True,
    )
    return _text_entries(turns).unionByName(_linked_entries(linked))


def _select_turns(messages: DataFrame) -> DataFrame:
    return messages.select(
        "conv_id", "turn", xxhash64("role", "text").alias("turn_hash"), "role", "text"
    )


def _build_sort_key(level: Column, index: Column) -> Column:
    return struct(
        "turn",
        "turn_hash",
        level.alias("wave"),
        lit(False).alias("is_answer"),
        index.alias("index"),
    )


def _parse_calls(turns: DataFrame) -> DataFrame:
    def parse_block(block: Column) -> Column:
        def extract_fields(call: Column) -> Column:
            # Read arguments as a string and reparse, since some logs store a JSON-encoded string instead of an object.
            arguments = to_json(
                try_parse_json(try_variant_get(call, "$.arguments", "string"))
            )
            name = try_variant_get(call, "$.name", "string")
            references = coalesce(
                regexp_extract_all(arguments, lit(_REFERENCE)), array()
            )
            fields = {
                "id": _extract_json_id(call, "id"),
                "name": name,
                "arguments": arguments,
                "references": references,
            }
            is_well_formed = (
                fields["id"].isNotNull() & name.isNotNull() & arguments.isNotNull()
            )
            return _named_struct(fields | {"unreadable": when(~is_well_formed, block)})

        return bind_once(try_parse_json(block), extract_fields)

    def assign_levels(calls: Column) -> Column:
        """Add each call's dependency level (`wave`) and drop the `references` that resolve within its own turn."""

        def update_call(call: Column, level: Column) -> Column:
            return call.withField("wave", level).withField(
                "references", array_except(call["references"], calls["id"])
            )

        return zip_with(calls, _compute_dependency_levels(calls), update_call)

    with_levels = bind_once(
        transform(regexp_extract_all("text", lit(_CALL_BLOCK)), parse_block),
        assign_levels,
    )
    exploded = turns.filter(col("role") == "assistant").select(
        *_TURN_KEY_COLUMNS, posexplode(with_levels).alias("index", "call")
    )
    sort_key = _build_sort_key(coalesce("call.wave", lit(_CYCLE_WAVE)), col("index"))
    return exploded.select("conv_id", sort_key.alias("order"), "call.*").drop("wave")


def _compute_dependency_levels(calls: Column) -> Column:
    """Return the topological level of each call in a turn, i.e. the length of its longest dependency chain.

    Each pass resolves the calls whose dependencies are all resolved. Calls in or downstream of a cycle stay null.
    """

    def find_dependencies(ids: Column) -> Column:
        def to_positions(references: Column) -> Column:
            return array_remove(
                transform(references, lambda ref: array_position(ids, ref).cast("int")),
                0,
            )

        return transform(calls["references"], to_positions)

    def resolve_levels(dependencies: Column) -> Column:
        def run_pass(state: Column, _: Column) -> Column:
            def compute_level(positions: Column) -> Column:
                upstream_levels = transform(
                    positions, lambda position: element_at(state["waves"], position)
                )
                is_ready = forall(upstream_levels, lambda level: level.isNotNull())
                return when(is_ready, coalesce(array_max(upstream_levels) + 1, lit(0)))

            def update_state(levels: Column) -> Column:
                return _named_struct(
                    {"waves": levels, "moving": levels != state["waves"]}
                )

            return when(
                state["moving"],
                bind_once(transform(dependencies, compute_level), update_state),
            ).otherwise(state)

        initial_state = _named_struct(
            {
                "waves": array_repeat(lit(None).cast("int"), size(dependencies)),
                "moving": lit(True),
            }
        )
        return aggregate(dependencies, initial_state, run_pass)["waves"]

    return bind_once(bind_once(calls["id"], find_dependencies), resolve_levels)


def _parse_results(turns: DataFrame) -> DataFrame:
    results = turns.filter(col("role") == "tool").withColumn(
        "result", try_parse_json("text")
    )
    content = to_json(try_variant_get("result", "$.content", "variant"))
    call_id = _extract_json_id(col("result"), "tool_call_id")
    return results.select(
        "conv_id",
        _build_sort_key(lit(_TEXT_WAVE), lit(0)).alias("order"),
        call_id.alias("id"),
        when(call_id.isNotNull(), content)
        .otherwise(_to_json_string("text"))
        .alias("content"),
        lit(False).alias("is_call"),
    )


def _build_call_result_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the sort keys of the first call and first result per id. This avoids join fan-out on duplicate ids."""
    sides = calls.select(*_CALL_JOIN_KEYS, col("order").alias("call")), results.select(
        *_CALL_JOIN_KEYS, col("order").alias("result")
    )
    tool_events = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .filter(col("id").isNotNull())
    )
    return tool_events.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min("call").alias("first_call"), F.min("result").alias("first_result")
    )


def _text_entries(turns: DataFrame) -> DataFrame:
    has_calls = col("role").eqNullSafe("assistant") & col("text").contains(
        "<tool_call>"
    ).eqNullSafe(True)
    stripped_text = btrim(regexp_replace("text", _CALL_BLOCK, ""), lit(" \t\r\n"))
    texts = turns.filter(
        ~col("role").eqNullSafe("tool") & ~(has_calls & (stripped_text == ""))
    )
    message = _build_json_object(
        content=_to_json_string(when(has_calls, stripped_text).otherwise(col("text"))),
        role=_to_json_string("role"),
    )
    return _entries(
        texts,
        _build_sort_key(lit(_TEXT_WAVE), lit(0)),
        message,
        lit(False),
        _build_fault_array(),
    )


def _find_dangling_references(calls: DataFrame) -> DataFrame:
    """Find calls that reference a missing call or one in a later turn. Only referenced calls are shuffled."""
    references = calls.select("conv_id", "order", explode("references").alias("id"))
    targets = (
        BloomFilter(_CALL_JOIN_KEYS, references)
        .passing(calls)
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.min("order").alias("first_call"))
    )
    turn_keys = [
        struct(f"{column}.turn", f"{column}.turn_hash")
        for column in ("first_call", "order")
    ]
    dangling = lookup(references, targets, _CALL_JOIN_KEYS, match_nulls=True).filter(
        col("first_call").isNull() | (turn_keys[0] > turn_keys[1])
    )
    return materialize(
        dangling.select("conv_id", "order", lit(True).alias("dangles")).distinct()
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return the calls with `own_faults`, the faults that do not depend on their results."""
    schemas = materialize(
        tools.groupBy("name").agg(
            F.min("parameters").alias("schema"), lit(True).alias("is_known")
        )
    )
    joined = lookup(
        lookup(
            calls,
            _find_dangling_references(calls),
            ["conv_id", "order"],
            match_nulls=True,
        ),
        schemas,
        "name",
    )
    is_well_formed = col("unreadable").isNull()
    faults = _build_fault_array(
        unknown_tool=is_well_formed & col("is_known").isNull(),
        circular_reference=col("order.wave") == _CYCLE_WAVE,
        dangling_reference=col("dangles"),
    )
    violations = find_schema_violations(
        try_parse_json("arguments"),
        when(is_well_formed, try_parse_json("schema")),
        _REFERENCE,
    )
    faults = concat(
        faults,
        transform(
            violations, lambda violation: concat(lit("invalid_arguments "), violation)
        ),
    )
    columns = *_CALL_JOIN_KEYS, "order", "name", "arguments", "unreadable"
    return joined.select(
        *columns, lit(True).alias("is_call"), faults.alias("own_faults")
    )


def _linked_entries(linked: DataFrame) -> DataFrame:
    is_call = col("is_call")
    sort_key, message, faults = (
        when(is_call, call_col).otherwise(result_col)
        for call_col, result_col in zip(_call_entry_columns(), _result_entry_columns())
    )
    return _entries(linked, sort_key, message, is_call, faults)


def _call_entry_columns() -> tuple[Column, Column, Column]:
    """Return the sort key, message and faults of a linked call."""
    is_well_formed = col("unreadable").isNull()
    faults = _build_fault_array(
        malformed_call=~is_well_formed,
        duplicate_call=col("order") != col("first_call"),
        unanswered_call=is_well_formed & col("first_result").isNull(),
    )
    call = _build_json_object(
        arguments=col("arguments"), id=col("id"), name=_to_json_string("name")
    )
    calls_json = concat(lit("["), when(is_well_formed, call).otherwise(""), lit("]"))
    message = _build_json_object(
        content=_to_json_string("unreadable"),
        role=lit('"assistant"'),
        tool_calls=calls_json,
    )
    return col("order"), message, concat(faults, "own_faults")


def _result_entry_columns() -> tuple[Column, Column, Column]:
    """Return the sort key, message and faults of a linked result. A call's first result is reordered to follow it."""
    is_answer = col("first_call").isNotNull() & (col("order") == col("first_result"))
    sort_key = when(
        is_answer, col("first_call").withField("is_answer", lit(True))
    ).otherwise(col("order"))
    faults = _build_fault_array(
        malformed_result=col("id").isNull(),
        orphan_result=col("id").isNotNull() & col("first_call").isNull(),
        duplicate_result=col("order") != col("first_result"),
    )
    return (
        sort_key,
        _build_json_object(
            content=col("content"), role=lit('"tool"'), tool_call_id=col("id")
        ),
        faults,
    )


def _entries(
    df: DataFrame, sort_key: Column, message: Column, is_call: Column, faults: Column
) -> DataFrame:
    columns = {
        "order": sort_key,
        "message": message,
        "is_call": is_call,
        "faults": faults,
    }
    return df.select(
        "conv_id", *(column.alias(name) for name, column in columns.items())
    )


def _assign_overflow_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign a `part` to each turn that overflows its conversation's first part. The result is usually empty."""
    sizes = turns.select(
        *_TURN_KEY_COLUMNS,
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("bytes"),
    )
    # Duplicates can only inflate a total, so only conversations that appear oversized need deduplicating.
    oversized = (
        sizes.groupBy("conv_id")
        .agg(F.sum("bytes").alias("total"))
        .filter(col("total") > part_bytes)
    )
    candidate_turns = lookup(
        sizes, materialize(oversized), "conv_id", "left_semi", match_nulls=True
    ).distinct()
    part = floor((col("running_total") - col("bytes")) / part_bytes).alias("part")
    running_totals = with_row_numbers(
        candidate_turns, ["conv_id"], ["turn", "turn_hash"], accumulate="bytes"
    )
    return materialize(
        running_totals.select(*_TURN_KEY_COLUMNS, part).filter(col("part") > 0)
    )


def _extract_json_id(value: Column, field: str) -> Column:
    """Extract an id as JSON text, so that both string and numeric ids are supported."""
    return nullif(to_json(try_variant_get(value, f"$.{field}", "variant")), lit("null"))


def _to_json_string(text: Column | str) -> Column:
    return to_json((col(text) if isinstance(text, str) else text).cast("variant"))


def _build_json_object(**members: Column) -> Column:
    """Build a JSON object from values that are already JSON-encoded."""
    pairs = (
        concat(lit(f'"{name}":'), coalesce(members[name], lit("null")))
        for name in sorted(members)
    )
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def _build_fault_array(**conditions: Column) -> Column:
    fault_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return array_compact(fault_names.cast("array<string>"))


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
