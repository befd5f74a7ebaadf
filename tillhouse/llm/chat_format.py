"""Chat formatting with round-trip validation: rendered text must parse back into the original turns.

The grammar is

    chat = "<s>" turn*
    turn = "<<SYS>>" text "<</SYS>>" | "[INST]" text "[/INST]" | "[REPLY]" text "</s>"
         | "[ROLE]" percent-encoded role ":" text "[/ROLE]"

where text contains no control tokens, and `&lt;`, `&lsqb;` and `&amp;` encode `<`, `[` and `&`. Each turn is first
rendered verbatim. The escape level is raised one step at a time, and only if the round trip fails, so the model sees
escape sequences only where necessary. Implemented entirely with built-in Spark functions.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once, bind_once
from tillhouse.llm import spans
from tillhouse.operators.timeline import Timeline, before
from tillhouse.session import get_shuffle_partitions

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
_CONTROL_TOKEN_PATTERN = "|".join(
    map(
        re.escape,
        [
            _BOS_TOKEN,
            *_FALLBACK_ROLE_MARKERS,
            *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
        ],
    )
)
# Order matters: unescaping applies these in sequence, so "&" must come last.
_ESCAPES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}
# Escape levels: nothing; control tokens; control tokens plus text that looks like an escape sequence.
_VERBATIM, _CONTROL_STRINGS, _LOOKALIKES = _LEVELS = range(3)


def render_turns(conversations: DataFrame) -> DataFrame:
    """Render each (`conv_id`, `turn`, `role`, `text`) row, adding `rendered` and the required `escape_level`.

    No shuffle is needed, regardless of conversation size. A null role or text is treated as an empty string.
    """
    return _with_rendering(conversations.select(*_turn_columns()))


def _turn_columns() -> list[Column]:
    role, text = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    return [F.col("conv_id"), F.col("turn"), role, text]


def _with_rendering(turns: DataFrame) -> DataFrame:
    def try_render(level: int) -> Column:
        def validate_round_trip(rendered: Column) -> Column:
            round_trips = parse_chat(F.concat(F.lit(_BOS_TOKEN), rendered)) == F.array(
                F.struct("role", "text")
            )
            return F.when(
                round_trips,
                F.struct(
                    rendered.alias("rendered"), F.lit(level).alias("escape_level")
                ),
            )

        return bind_once(
            _render_turn(F.col("role"), _escape(F.col("text"), level)),
            validate_round_trip,
        )

    first_valid = F.coalesce(
        *map(try_render, _LEVELS), F.raise_error("no escaping lets a turn parse back")
    )
    return turns.withColumn("accepted", evaluate_once(first_valid)).select(
        *turns.columns, "accepted.*"
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Build one training text per `conv_id`, with a loss mask over the assistant's replies.

    Returns `conv_id`, `formatted`, `escaped_turns` and the spans of the assistant's text: `loss_mask` in code points
    and `loss_mask_bytes` in UTF-8 bytes. Each conversation becomes a single value, so it must fit in one task;
    `format_chat_parts` has no such limit.

    Every row is a turn; none is deduplicated or truncated. Turns are ordered by `turn` (nulls last), then role, then
    text. A null role or text is treated as empty, rows with a null ID form one conversation, and other columns are
    ignored. Empty input produces empty output.
    """
    return _assemble_chats(render_turns(conversations), ["conv_id"])


def format_chat_parts(conversations: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Like `format_chats`, but split each conversation into chunks of `turns_per_part` turns, numbered by `part`.

    Each part is a standalone chat with its own loss mask, and together the parts contain every turn in order. No
    aggregation collects more than one part, even if the table is skewed toward one conversation or duplicated row.
    Nulls and duplicates are handled as in `format_chats`.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turns = conversations.groupBy(*_turn_columns()).agg(F.count("*").alias("copies"))
    order_cols = ["unnumbered", "turn", "role", "text"]
    timeline = Timeline.of(
        turns.withColumn("unnumbered", F.col("turn").isNull()), ["conv_id"], order_cols
    )
    indexed_turns = timeline.scan(first=before("sum", F.col("copies"))).rows

    first_pos = F.col("first")
    last_pos = F.col("first") + F.col("copies") - 1
    part_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(turns_per_part))
            for pos in (first_pos, last_pos)
        )
    )
    parts = indexed_turns.withColumn("part", F.explode(part_ids))
    # Set the partition count explicitly: duplicates are exploded after the shuffle, so its size understates the work.
    repartitioned = parts.repartition(
        get_shuffle_partitions(conversations.sparkSession), "conv_id", "part"
    )
    part_start = F.col("part") * turns_per_part
    positions = F.sequence(
        F.greatest(first_pos, part_start),
        F.least(last_pos, part_start + turns_per_part - 1),
    )
    return _assemble_chats(
        _with_rendering(repartitioned).withColumn("place", F.explode(positions)),
        ["conv_id", "part"],
    )


def _assemble_chats(turns: DataFrame, group_cols: list[str]) -> DataFrame:
    """Concatenate the rendered turns grouped by `group_cols` and compute the spans of the assistant's replies."""
    turn_window = Window.partitionBy(*group_cols).orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    opening, closing = _ROLE_MARKERS["assistant"]

    def reply_span(length: Column) -> Column:
        end = len(_BOS_TOKEN) + F.sum(length).over(cumulative_window)
        return F.when(
            F.col("role") == "assistant",
            spans.span(end - length + len(opening), end - len(closing)),
        )

    turns_with_spans = turns.select(
        *group_cols,
        "escape_level",
        F.struct(F.row_number().over(turn_window).alias("place"), "rendered").alias(
            "turn"
        ),
        reply_span(F.length("rendered")).alias("characters"),
        reply_span(F.octet_length("rendered")).alias("bytes"),
    )
    return turns_with_spans.groupBy(*group_cols).agg(
        F.concat_ws(
            "", F.lit(_BOS_TOKEN), F.sort_array(F.collect_list("turn"))["rendered"]
        ).alias("formatted"),
        F.count_if(F.col("escape_level") > _VERBATIM).alias("escaped_turns"),
        F.sort_array(F.collect_list("characters")).alias("loss_mask"),
        F.sort_array(F.collect_list("bytes")).alias("loss_mask_bytes"),
    )


def parse_chat(formatted: Column) -> Column:
    """Parse a formatted chat into an array of (`role`, `text`) structs, or null if it does not match the grammar."""

    def parse_tokens(tokens: Column) -> Column:
        markers = tokens["markers"]
        texts = tokens["before"]
        turn_starts = F.filter(
            F.transform(markers, lambda _, i: i), lambda i: i % 2 == 1
        )

        def parse_turn_at(index: Column) -> Column:
            turn = _parse_turn(
                F.get(markers, index),
                F.get(texts, index + 1),
                F.get(markers, index + 1),
            )
            return F.when(F.get(texts, index + 2) == "", turn)

        valid_start = (
            (F.get(markers, 0) == _BOS_TOKEN)
            & (F.get(texts, 0) == "")
            & (F.get(texts, 1) == "")
        )
        return bind_once(
            F.transform(turn_starts, parse_turn_at),
            lambda turns: F.when(valid_start & F.forall(turns, F.isnotnull), turns),
        )

    markers = F.regexp_extract_all(formatted, F.lit(_CONTROL_TOKEN_PATTERN), 0).alias(
        "markers"
    )
    return bind_once(
        F.struct(markers, F.split(formatted, _CONTROL_TOKEN_PATTERN).alias("before")),
        parse_tokens,
    )


def extract_masked_texts(formatted: Column, loss_mask_bytes: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(content: Column) -> Column:
        return F.transform(
            loss_mask_bytes,
            lambda span: _unescape(spans.slice_bytes(content, span).cast("string")),
        )

    return bind_once(formatted.cast("binary"), extract_spans)


def _parse_turn(opening: Column, body: Column, closing: Column) -> Column:
    def match_turn(markers: tuple[str, str], role: Column, text: Column) -> Column:
        turn = F.struct(role.alias("role"), _unescape(text).alias("text"))
        return F.when(
            (opening == markers[0])
            & (closing == markers[1])
            & role.isNotNull()
            & text.isNotNull(),
            turn,
        )

    role_and_text = F.split(body, ":", 2)
    fallback = match_turn(
        _FALLBACK_ROLE_MARKERS,
        F.try_url_decode(F.get(role_and_text, 0)),
        F.get(role_and_text, 1),
    )
    return F.coalesce(
        *(
            match_turn(markers, F.lit(role), body)
            for role, markers in _ROLE_MARKERS.items()
        ),
        fallback,
    )


def _render_turn(role: Column, text: Column) -> Column:
    def wrap(markers: tuple[str, str], *body: Column) -> Column:
        return F.concat(F.lit(markers[0]), *body, F.lit(markers[1]))

    fallback = wrap(_FALLBACK_ROLE_MARKERS, F.url_encode(role), F.lit(":"), text)
    return F.coalesce(
        *(
            F.when(role == name, wrap(markers, text))
            for name, markers in _ROLE_MARKERS.items()
        ),
        fallback,
    )


def _escape(text: Column, level: int) -> Column:
    def escape_leading_char(text: Column, char: str, pattern: str) -> Column:
        return F.regexp_replace(text, f"(?={pattern}){re.escape(char)}", _ESCAPES[char])

    if level >= _LOOKALIKES:
        text = escape_leading_char(text, "&", "|".join(_ESCAPES.values()))
    if level >= _CONTROL_STRINGS:
        text = escape_leading_char(
            escape_leading_char(text, "<", _CONTROL_TOKEN_PATTERN),
            "[",
            _CONTROL_TOKEN_PATTERN,
        )
    return text


def _unescape(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(_ESCAPES[char]), F.lit(char)),
        _ESCAPES,
        text,
    )
