"""Tests for chat snapshot deduplication and formatting. All chat turns here are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.checks import index_by, get_executed_plan, to_tuples
from tests.llm.corpus import make_df
from tillbook.llm import queries
from tillbook.llm.chat_snapshots import ChatTemplate, format_chats

COMPACT_TEMPLATE = ChatTemplate(before_role="<", after_role=":", after_text=">")


def make_turns_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return make_df(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


def test_deduplication_matches_pairwise_comparison(spark, as_if_huge):
    rng = random.Random(1)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é"), ("assistant", "")]
    chats = {n: [turns[0], *rng.choices(turns, k=rng.randrange(5))] for n in range(120)}
    chats[200] = rng.choices(turns, k=200)
    chats[201] = chats[200][:150]
    rows = [
        (n, 3 * index, *turn)
        for n, chat in chats.items()
        for index, turn in enumerate(chat)
    ]

    def is_snapshot(n):
        prefix_matches = (
            m for m, chat in chats.items() if chat[: len(chats[n])] == chats[n]
        )
        return any(m < n or len(chats[m]) > len(chats[n]) for m in prefix_matches)

    expected = {
        n: (
            "".join(f"<{role}:{text}>" for role, text in chat),
            list(chats.values()).count(chat),
        )
        for n, chat in chats.items()
        if not is_snapshot(n)
    }
    assert (
        index_by(
            format_chats(make_turns_df(spark, rows), COMPACT_TEMPLATE),
            "conv_id",
            "text",
            "n_copies",
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        *[(1, 0, "user", "a")] * 2,
        (1, None, None, None),
        (1, 5, "assistant", "b"),
        *((2, 0, "user", "x"), (2, 0, "user", "y")),
        *((3, 7, "user", "y"), (3, 7, "user", "x")),
        *((4, 0, "assistant", "b"), (4, 1, "user", "a")),
        (None, 0, "user", "stray"),
    ]
    turns_df = make_turns_df(spark, rows).withColumns(
        {name: lit(0) for name in ("digest", "position")}
    )
    chats = index_by(
        format_chats(turns_df, COMPACT_TEMPLATE), "conv_id", "text", "n_copies"
    )
    assert chats.pop(2) in [("<user:x><user:y>", 2), ("<user:y><user:x>", 2)]
    assert chats == {
        1: ("<user:a><assistant:b><unknown:>", 1),
        4: ("<assistant:b><user:a>", 1),
    }
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_splits_long_conversation_with_loss_spans_per_part(spark):
    roles = ["user", "assistant"] * 20
    rows = [
        (1, n, role, f"é{n}" * (9999 if n == 9 else n)) for n, role in enumerate(roles)
    ]
    parts = sorted(
        to_tuples(
            format_chats(
                make_turns_df(spark, rows), COMPACT_TEMPLATE, part_chars=300
            ).drop("conv_id")
        )
    )
    assert len(parts) > 5
    assert "".join(part[3] for part in parts) == "".join(
        f"<{r}:{text}>" for _, _, r, text in rows
    )
    loss_texts = [
        text[s["start"] : s["end"]] for *_, text, spans in parts for s in spans
    ]
    assert loss_texts == [
        f"{text}>" for _, _, role, text in rows if role == "assistant"
    ]


def test_query_formats_chats_without_python_udfs(spark, tables):
    result = queries.chat_formatting(spark, tables)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    chats = index_by(result, "conv_id", "n_turns", "text").values()
    assert chats and all(
        text.count("<|im_start|>") == num_turns for num_turns, text in chats
    )
