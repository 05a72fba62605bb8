"""Convert logged chat turns with tool calls into ordered, validated, canonical JSON.

The input has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Two roles contain JSON:

- ``tool_call``: ``{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}``. The
  arguments may also be a JSON-encoded string, and ``depends_on`` is optional.
- ``tool``: the result, ``{"id": ..., "content": ...}``.

Tools respond asynchronously, so a result may appear anywhere in the log, and a call may precede its
dependencies. All logic uses DataFrame expressions, and a long conversation spans many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from tillgate.llm.frames import workspace
from tillgate.llm.json_schema import conforms
from tillgate.llm.prefix_sums import with_prefix_sums
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize

CALL, RESULT = "tool_call", "tool"

_MAX_TURN = 2**63 - 1


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Convert each row to a canonical JSON ``message`` with a per-conversation sort key, ``order``.

    Messages are ordered by turn, except that a result immediately follows its call, and a call
    follows all of its dependencies. Canonical JSON has recursively sorted keys, no extra whitespace
    and no trailing zeros in decimals. Only calls and results are shuffled.

    Args:
        tools: mapping from tool name to the JSON Schema of its arguments.

    Returns:
        ``conv_id``, ``order``, ``role``, ``message`` and ``problems``. Invalid messages are never
        dropped. The possible problems are ``malformed`` (missing id or name), ``unknown_tool``,
        ``invalid_arguments``, ``duplicate_id`` (a later call or result that reuses an id),
        ``unanswered``, ``orphan`` (a result with no call), ``unknown_dependency`` and ``circular``
        (in or downstream of a cycle; such calls keep their original turn).

    Duplicate rows produce identical output. Ties within a turn are broken by content hash, and null
    turns sort last. Rows with a null ``conv_id`` form one conversation. A null role or text is
    omitted from the JSON; empty and long texts are preserved in full. Other columns are ignored.
    Empty input returns an empty result.
    """
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    log_position = _struct(turn=turn, tie=xxhash64("role", "text"))
    rows = turns.select("conv_id", "role", "text", log_position.alias("logged"))
    is_tool_message = col("role").isin(CALL, RESULT).eqNullSafe(True)
    with workspace(turns.sparkSession) as keep:
        messages = materialize(
            _parse_tool_messages(rows.filter(is_tool_message), tools)
        )
        links = _order_calls(materialize(_join_calls_to_results(messages)))
        tool_messages = keep(
            _with_order_and_errors(join_lookup(messages, links, ["key"]))
        )

    order = _order_key(col("logged.turn"), lit(0), col("logged"), lit(False))
    plain_messages = rows.filter(~is_tool_message).select(
        "conv_id", order, "role", _plain_message(), array()
    )
    return tool_messages.union(plain_messages)


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], *, messages_per_part: int = 512
) -> DataFrame:
    """Deduplicate the output of ``link_tool_calls`` and serialise it as ``{"messages":[...]}``.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, the sorted distinct ``problems``,
    ``valid`` (no problems) and ``json``. To bound row size, a conversation with more than
    ``messages_per_part`` messages is split across rows, numbered by ``part`` from 0.
    """
    messages = _with_parts(link_tool_calls(turns, tools), messages_per_part)
    distinct_messages = collect_set(struct("order", "role", "message", "problems"))
    parts = messages.groupBy("conv_id", "part").agg(
        sort_array(distinct_messages).alias("in_order")
    )

    problems = sort_array(array_distinct(flatten("in_order.problems")))
    document = concat(
        lit('{"messages":['), array_join("in_order.message", ","), lit("]}")
    )
    return parts.select(
        "conv_id",
        "part",
        size("in_order").alias("n_messages"),
        size(F.filter("in_order.role", lambda role: role == CALL)).alias("n_calls"),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        document.alias("json"),
    )


def _with_parts(messages: DataFrame, messages_per_part: int) -> DataFrame:
    """Add the ``part`` column, computing row numbers only for keys of multi-part conversations."""
    key_cols = ["conv_id", "order"]
    with workspace(messages.sparkSession) as keep:
        message_counts = messages.groupBy("conv_id").count()
        long_convs = materialize(
            message_counts.filter(col("count") > messages_per_part)
        )
        if long_convs.isEmpty():
            return messages.withColumn("part", lit(0).cast("long"))
        keys = join_lookup(
            messages.select(key_cols), long_convs, ["conv_id"], "left_semi"
        ).distinct()
        numbered = with_prefix_sums(keys, ["order"], per="conv_id", into="before")
        part = floor(col("before.rows") / messages_per_part).alias("part")
        overflow_parts = keep(numbered.select(*key_cols, part).filter("part > 0"))
    return join_lookup(messages, overflow_parts, key_cols).fillna({"part": 0})


def _parse_tool_messages(rows: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse each call and result into a canonical ``message``, with any row-level error in ``flaw``.

    A malformed message gets its own join ``key``, so it matches no other message.
    """
    role = col("role")

    def get_field(name: str, data_type: str, for_role: str | None = None) -> Column:
        value = try_variant_get("payload", f"$.{name}", data_type)
        return when(role == for_role, value) if for_role else value

    has_required_name = (role == RESULT) | get_field("name", "string").isNotNull()
    depends_on = array_compact(get_field("depends_on", "array<string>", CALL))
    rows = rows.withColumn("payload", try_parse_json("text")).withColumns(
        {
            "call_id": when(has_required_name, get_field("id", "string")),
            "name": get_field("name", "string", CALL),
            # Reading as a string yields JSON text for both objects and JSON-encoded strings.
            "arguments": try_parse_json(get_field("arguments", "string", CALL)),
            "depends_on": sort_array(array_distinct(depends_on)),
        }
    )

    error = when(isnull("call_id"), "malformed")
    for name, schema in tools.items():
        is_invalid = ~conforms(col("arguments"), schema)
        error = error.when(col("name") == name, when(is_invalid, "invalid_arguments"))
    tool_message = _struct(
        arguments=coalesce("arguments", get_field("arguments", "variant", CALL)),
        content=get_field("content", "variant", RESULT),
        depends_on=when(size("depends_on") > 0, col("depends_on")),
        id=col("call_id"),
        name=col("name"),
        role=role,
    )
    fallback_key = to_json(struct("conv_id", "logged"))
    return rows.select(
        nvl2("call_id", _key(col("call_id")), fallback_key).alias("key"),
        transform("depends_on", _key).alias("needs"),
        "conv_id",
        "role",
        "logged",
        error.when(role == CALL, "unknown_tool").alias("flaw"),
        nvl2("call_id", to_json(tool_message), _plain_message()).alias("message"),
    )


def _join_calls_to_results(messages: DataFrame) -> DataFrame:
    """Return the log positions of the first ``call`` and first ``result`` for each key.

    Both sides have one row per key, so the hash join is not skewed.
    """
    first_call = F.min(struct("logged", "needs"))
    calls = messages.filter(col("role") == CALL).filter(
        "flaw IS DISTINCT FROM 'malformed'"
    )
    calls = calls.groupBy("key").agg(
        first_call.logged.alias("call"), first_call.needs.alias("needs")
    )
    results = messages.filter(col("role") == RESULT)
    results = results.groupBy("key").agg(F.min("logged").alias("result"))
    return calls.join(results.hint("shuffle_hash"), "key", "left")


def _order_calls(calls: DataFrame) -> DataFrame:
    """Order calls topologically, adding a ``rank`` to those that must move after a dependency.

    Each call starts at its own turn with depth 0. While a dependency does not rank before it, the
    call moves to that dependency's turn, one level deeper. Each iteration propagates only the
    previous iteration's updates, so an ordered log converges immediately regardless of chain
    length. Updates carry the path of calls that caused them, and a call that appears in its own
    path is part of a cycle. Calls with very many dependents are salted in the joins.
    """

    def make_rank(circular: bool, turn: str, depth: Column | int = 0) -> Column:
        return _struct(circular=lit(circular), turn=col(turn), depth=lit(depth))

    is_circular = col("rank.circular") | array_contains("path", col("key"))
    next_rank = make_rank(False, "rank.turn", col("rank.depth") + 1)
    update = _struct(
        rank=when(is_circular, make_rank(True, "call.turn")).otherwise(next_rank),
        path=when(is_circular, array("key")).otherwise(concat("path", array("key"))),
    )

    edges = calls.select("key", "call", explode("needs").alias("needed"))
    initial_rank = make_rank(False, "call.turn")
    frontier = calls.select(
        "key", initial_rank.alias("rank"), array("key").alias("path")
    )
    rank_updates = frontier.drop("path").limit(0)
    while not frontier.isEmpty():
        dependents = join_lookup(
            edges, frontier.withColumnRenamed("key", "needed"), ["needed"], "inner"
        )
        candidates = dependents.filter(update.rank > initial_rank).select(
            "key", update.alias("move")
        )
        max_ranks = candidates.unionByName(
            rank_updates, allowMissingColumns=True
        ).groupBy("key")
        max_ranks = max_ranks.agg(
            F.max("move").alias("move"), F.max("rank").alias("held")
        )
        frontier = materialize(
            max_ranks.filter("held IS NULL OR move.rank > held").select("key", "move.*")
        )
        rank_updates = rank_updates.union(frontier.drop("path"))

    known_keys = calls.select(col("key").alias("needed"))
    unmatched_edges = join_lookup(edges, known_keys, ["needed"], "left_anti")
    dangling = unmatched_edges.select("key", lit(True).alias("dangling"))
    combined = calls.drop("needs")
    for df in (rank_updates, dangling):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("key").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )


def _with_order_and_errors(messages: DataFrame) -> DataFrame:
    """Add ``order`` and ``problems`` to calls and results. A linked result inherits its call's rank."""
    log_position = col("logged")
    is_result = col("role") == RESULT
    is_first = log_position == when(is_result, col("result")).otherwise(col("call"))
    is_first_call = is_first & ~is_result
    checks = {
        "duplicate_id": ~is_first,
        "unanswered": is_first_call & isnull("result"),
        "orphan": isnull("flaw") & isnull("call"),
        "unknown_dependency": is_first_call & col("dangling"),
        "circular": is_first_call & col("rank.circular"),
    }
    problems = array_compact(
        array("flaw", *(when(cond, name) for name, cond in checks.items()))
    )

    rank = when(is_first, col("rank"))
    anchor = when(is_first, col("call")).otherwise(log_position)
    order = _order_key(
        coalesce(rank.turn, anchor.turn), zeroifnull(rank.depth), anchor, is_result
    )
    return messages.select(
        "conv_id", order, "role", "message", problems.alias("problems")
    )


def _order_key(
    turn: Column, depth: Column, anchor: Column, is_result: Column
) -> Column:
    return _struct(turn=turn, depth=depth, anchor=anchor, is_result=is_result).alias(
        "order"
    )


def _key(call_id: Column) -> Column:
    """Build a non-null string join key from the conversation id and call id."""
    return to_json(array(col("conv_id").cast("string"), call_id))


def _plain_message() -> Column:
    return to_json(_struct(content=col("text"), role=col("role")))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
