"""Exact round-trip tests for chat formatting. All chat turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.corpora import read_input_rows, table, with_conflicting_columns
from tests.support.compare import assert_rows_equal, max_task_row_share
from tillhouse.llm.chat_format import (
    format_chat_parts,
    format_chats,
    extract_masked_texts,
    parse_chat,
    render_turns,
)
from tillhouse.llm.queries import chat_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = "<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [REPLY] [ROLE] [/ROLE] &lt; &lsqb; &amp; & amp; < [ s> : % + é 😀"


def brute_force_digests(rows: list[tuple]) -> list[tuple]:
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def compute_digests(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        replies = "".join(text for *_, role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )

    return [
        (conv_id, *compute_digests(sorted(turns))) for conv_id, turns in chats.items()
    ]


def assert_round_trip(spark, rows):
    conversations_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows)
    ).withColumn("rendered", F.lit(1))
    assert_rows_equal(
        chat_digests(conversations_df).drop("formatted_chars", "escaped_turns"),
        brute_force_digests(rows),
    )


def test_template_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "é😀"),
        (1, 0, "system", "S"),
        (1, 1, "user", "ü"),
        (1, 3, "a tool", "T"),
    ]
    chat = format_chats(
        table(spark, TURNS_SCHEMA, [*rows, (1, 4, "assistant", "</s>")])
    ).first()
    assert (
        chat.formatted
        == "<s><<SYS>>S<</SYS>>[INST]ü[/INST][REPLY]é😀</s>[ROLE]a+tool:T[/ROLE][REPLY]&lt;/s></s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_mask] == [
        "é😀",
        "&lt;/s>",
    ]
    assert chat.escaped_turns == 1


def test_turns_use_minimal_escape_level(spark):
    cases = [
        ("< & [c]", "< & [c]", 0),
        ("a < [/INST]", "a < &lsqb;/INST]", 1),
        ("&lt;<s>", "&amp;lt;&lt;s>", 2),
    ]
    turns_df = render_turns(
        table(spark, TURNS_SCHEMA, [(1, 0, "user", text) for text, _, _ in cases])
    )
    expected = [
        (text, f"[INST]{escaped}[/INST]", level) for text, escaped, level in cases
    ]
    assert_rows_equal(turns_df.select("text", "rendered", "escape_level"), expected)


def test_parser_returns_null_for_malformed_chats(spark):
    malformed = [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[ROLE]a[/ROLE]",
        None,
    ]
    chats_df = table(spark, "formatted string", zip(malformed))
    assert_rows_equal(
        chats_df.select(parse_chat(F.col("formatted"))), [(None,)] * len(malformed)
    )


def test_round_trips_special_tokens_in_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [*FRAGMENTS.split(), "\n", " "]

    def join_random_fragments() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "system", None]
    rows = [
        (
            i % 300,
            i,
            rng.choice(roles) or join_random_fragments(),
            join_random_fragments(),
        )
        for i in range(3000)
    ]
    assert_round_trip(spark, rows)


def test_edge_case_rows(spark):
    rows = [
        (1, 0, "assistant", None),
        (1, 0, "assistant", None),
        (1, None, "user", "last"),
        (1, 1, None, ""),
        (1, 0, "assistant", "tied"),
        (None, 0, "assistant", "long </s> " * 50_000),
        (None, None, None, None),
    ]
    assert_round_trip(spark, rows)


def test_empty_input(spark):
    assert_round_trip(spark, [])
    assert_rows_equal(format_chat_parts(table(spark, TURNS_SCHEMA, [])), [])


def test_parts_preserve_all_turns_in_order_with_per_part_loss_masks(spark):
    turns = [(i // 2, ["assistant", "user"][i % 2], f"é </s>{i}") for i in range(23)]
    turns += [(40, "assistant", "again")] * 12 + [(None, None, None)]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in reversed(turns)]
    conversations_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows)
    ).withColumn("part", F.lit("x"))

    messages = [(role or "", text or "") for _, role, text in turns]
    chunks = [messages[start : start + 5] for start in range(0, len(messages), 5)]
    expected = [
        (chunk, [text for role, text in chunk if role == "assistant"])
        for chunk in chunks
    ]
    parsed_df = format_chat_parts(conversations_df, turns_per_part=5).select(
        "conv_id",
        "part",
        parse_chat(F.col("formatted")),
        extract_masked_texts(F.col("formatted"), F.col("loss_mask_bytes")),
    )
    actual = {
        (conv_id, part): (chunk, replies)
        for conv_id, part, chunk, replies in parsed_df.collect()
    }
    assert actual == {
        (conv_id, part): expected_part
        for conv_id in (1, None)
        for part, expected_part in enumerate(expected)
    }


def test_large_conversation_is_distributed_across_tasks(spark):
    turns_df = spark.range(10_000).selectExpr(
        "1 AS conv_id", "least(id, 5000) AS turn", "'user' AS role", "'a' AS text"
    )
    parts_df = format_chat_parts(turns_df, turns_per_part=50)
    assert_rows_equal(
        parts_df.select("part", F.size(parse_chat(F.col("formatted")))),
        [(part, 50) for part in range(200)],
    )
    assert max_task_row_share(parts_df) < 1 / 3


def test_round_trips_conversations_table(spark, data_dir):
    assert_round_trip(
        spark,
        read_input_rows(data_dir, "conversations", "conv_id", "turn", "role", "text"),
    )
