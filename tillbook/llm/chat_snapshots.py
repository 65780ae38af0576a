"""Deduplicate cumulative chat snapshots and render the remaining conversations for training.

A service that logs the full conversation on every request stores early turns many times. Each turn
is assigned a rolling hash of the conversation prefix ending at that turn. A conversation whose
final hash matches a proper prefix of another is a snapshot, and is dropped with an anti-join.

The rolling hash is a cumulative sum of 120-bit hashes of position, role and text. The sum can be
computed in slices, so no task needs a whole conversation. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillbook.llm.columns import null_to_empty, store
from tillbook.skew import lookup, number_rows, running_totals

_TURN_KEY = ["conv_id", "turn", "digest"]
_HASH_LANES = ("high", "low")
_LANE_DIGITS = 15


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 20
) -> DataFrame:
    """Deduplicate and render conversations from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    A conversation is dropped if its (role, text) sequence is a prefix of a longer conversation or
    duplicates one with a smaller id. The output has ``conv_id``, ``part``, ``n_turns``,
    ``n_copies`` (the number of identical conversations), ``text`` and ``loss_spans``. Loss spans
    cover the trained role's texts and closing delimiters, in code points, end exclusive. The first
    turn starting at or after each multiple of ``part_chars`` begins a new part, so very long
    conversations are split into several bounded rows.

    Duplicate rows count once. Turns are ordered by ``turn``, nulls last, with ties broken by
    content digest; gaps in the numbering are ignored. Null text is treated as empty, null roles
    default to ``missing_role``, and rows with a null ``conv_id`` are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    role = coalesce("role", lit(template.missing_role))
    text = null_to_empty("text")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes = _compute_prefix_hashes(
        turns.withColumn("chars", length(_render_turn(template)))
    )
    maximal_chats = store(_find_maximal_conversations(prefixes), "maximal-chats")
    retained_turns = lookup(prefixes, maximal_chats, "conv_id", row_id="position")
    return _render_conversations(
        turns.dropDuplicates(_TURN_KEY).join(retained_turns, _TURN_KEY),
        template,
        part_chars,
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's position, start offset and prefix hashes.

    The ``before`` hash excludes the turn itself, and ``through`` includes it.
    """
    distinct_turns = store(turns.select(*_TURN_KEY, "chars").distinct(), "turns")
    order_by = ["turn", "digest"]
    numbered = number_rows(
        distinct_turns, ["conv_id"], order_by, "position"
    ).withColumn(
        "hash",
        sha2(concat("digest", col("position").cast("string").cast("binary")), 256),
    )
    turn_hash = {
        lane: conv(
            substring("hash", 1 + index * _LANE_DIGITS, _LANE_DIGITS), 16, 10
        ).cast("decimal(20,0)")
        for index, lane in enumerate(_HASH_LANES)
    }
    cumulative = running_totals(
        numbered,
        ["conv_id"],
        order_by,
        turn_hash | {"end": col("chars")},
        distinct_turns,
    )

    def pack_lanes(values: dict[str, Column]) -> Column:
        return struct(
            *(values[lane].cast("decimal(32,0)").alias(lane) for lane in _HASH_LANES)
        )

    prefixes = cumulative.select(
        *_TURN_KEY,
        "position",
        (col("end") - col("chars")).alias("start"),
        pack_lanes({lane: col(lane) - turn_hash[lane] for lane in _HASH_LANES}).alias(
            "before"
        ),
        pack_lanes({lane: col(lane) for lane in _HASH_LANES}).alias("through"),
    )
    return store(prefixes, "turn-prefixes")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides are deduplicated before the join, so a very common prefix contributes only one row.
    """
    conversations = (
        prefixes.groupBy("conv_id")
        .agg(max_by("through", "position").alias("hash"))
        .groupBy("hash")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.select(col("before").alias("hash")).distinct()
    return conversations.join(proper_prefixes, "hash", "left_anti").drop("hash")


def _render_turn(template: ChatTemplate) -> Column:
    prefix = template.before_role
    separator = template.after_role
    suffix = template.after_text
    return concat(lit(prefix), "role", lit(separator), "text", lit(suffix))


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    header_length = (
        len(template.before_role) + length("role") + len(template.after_role)
    )
    turn_struct = struct(
        "start",
        _render_turn(template).alias("text"),
        when(col("role") == template.trained_role, header_length).alias("header"),
    )
    parts = turns.groupBy(
        "conv_id", floor(col("start") / part_chars).alias("part"), "n_copies"
    ).agg(sort_array(collect_list(turn_struct)).alias("turns"))

    def get_loss_span(turn: Column) -> Column:
        start = turn["start"] - col("turns")[0]["start"]
        end = start + length(turn["text"])
        return struct((start + turn["header"]).alias("start"), end.alias("end"))

    trained_turns = F.filter("turns", lambda turn: turn["header"].isNotNull())
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join("turns.text", "").alias("text"),
        transform(trained_turns, get_loss_span).alias("loss_spans"),
    )
