"""Render a multi-party conversation from each participant's perspective.

In a participant's rendering, that participant is the assistant, the others are named users, and
only the assistant's turns count towards the loss::

    <|im_start|>user name=Ana
    Lunch?<|im_end|>
    <|im_start|>assistant
    At noon.<|im_end|>

Everything here is built from Spark SQL functions; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    least,
    length,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from martkit.llm.steps import stores_result
from martkit.operators.grouping import prepare_for_skew_join
from martkit.operators.ordered import OrderedGroups, sum_before

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_UNKNOWN_SPEAKER = "unknown"
_TURN_ORDER = ["unnumbered", "turn", "speaker", "digest"]
_TURN_OVERHEAD_CHARS = 64


def rotate_perspectives(
    conversations: DataFrame,
    *,
    speaker: str = "role",
    system_speakers: Sequence[str] = ("system",),
    part_chars: int = 500_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``speaker`` and ``text`` once per participant.

    Returns ``conv_id``, ``part``, ``perspective`` (the assistant), ``n_turns``, the rendered
    ``text``, ``turn_mask`` (which turns are the assistant's), ``loss_spans`` (``start`` and
    exclusive ``end`` of those turns' text and end tokens, in code points) and ``n_loss_chars``.
    ``system_speakers`` keep the system role and get no rendering. Special tokens inside a text or
    speaker name are escaped with a space to prevent turn injection.

    Each rendering covers the whole conversation. To bound task memory, it is split at turn
    boundaries into parts of about ``part_chars`` characters, numbered from 0. Concatenating their
    texts and masks in order gives the same rendering for any ``part_chars``; span offsets are
    relative to their part. A part is not a standalone training sample: use ``join_parts`` to get
    one row per rendering.

    A null text is an empty turn and a null speaker becomes ``unknown``. Unnumbered turns sort last;
    ties are broken by speaker and then by the MD5 of the text. Rows are deduplicated, and rows with
    a null ``conv_id`` are dropped. Other columns are ignored; empty input returns no rows.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be positive")
    text = coalesce(col("text").cast("string"), lit(""))
    turns = conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        coalesce(col(speaker).cast("string"), lit(_UNKNOWN_SPEAKER)).alias("speaker"),
        md5(text).alias("digest"),
        _escape_special_tokens(text).alias("text"),
    )
    system_array = lit(list(system_speakers)).cast("array<string>")
    overflow_turns = _find_overflow_turns(turns, part_chars)
    assigned_turns = turns.join(
        overflow_turns, ["conv_id", *_TURN_ORDER], "left"
    ).select("conv_id", "part", "speaker", struct(*_TURN_ORDER, "text").alias("said"))
    parts = (
        assigned_turns.unionByName(
            _get_speakers_per_part(turns, overflow_turns), allowMissingColumns=True
        )
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(
            collect_set("said").alias("turns"), collect_set("speaker").alias("everyone")
        )
        .withColumn("turns", sort_array("turns"))
    )
    turn_mask = transform("turns", lambda turn: turn["speaker"] == col("perspective"))
    return (
        parts.withColumn("perspective", explode(array_except("everyone", system_array)))
        .withColumn(
            "rendered",
            transform("turns", lambda turn: _render_turn(turn, system_array)),
        )
        .withColumn("loss_spans", _loss_spans(col("rendered")))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.size("turns").alias("n_turns"),
            array_join(transform("rendered", _concat_turn), "").alias("text"),
            turn_mask.alias("turn_mask"),
            "loss_spans",
            aggregate(
                "loss_spans",
                lit(0),
                lambda total, span: total + span["end"] - span["start"],
            ).alias("n_loss_chars"),
        )
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """Concatenate ``rotate_perspectives`` output into one row per conversation and participant.

    Each full rendering must fit in a task's memory.
    """

    def append_part(state: Column, part: Column) -> Column:
        offset = state["done"]
        shifted_spans = transform(
            part["loss_spans"], lambda s: _span(offset + s["start"], offset + s["end"])
        )
        return _span_state(
            offset + length(part["text"]), concat(state["spans"], shifted_spans)
        )

    sorted_parts = sort_array(
        collect_list(struct("part", "text", "turn_mask", "loss_spans"))
    )
    return parts.groupBy("conv_id", "perspective").agg(
        F.sum("n_turns").alias("n_turns"),
        array_join(sorted_parts["text"], "").alias("text"),
        flatten(sorted_parts["turn_mask"]).alias("turn_mask"),
        aggregate(sorted_parts, _initial_span_state(), append_part)["spans"].alias(
            "loss_spans"
        ),
        F.sum("n_loss_chars").alias("n_loss_chars"),
    )


@stores_result
def _find_overflow_turns(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return the turns that fall after part 0, with their ``part``, without shuffling any text."""
    size = length("text") + length("speaker") + _TURN_OVERHEAD_CHARS
    # Cap each turn's size at part_chars so that part numbers have no gaps.
    sizes = turns.select(
        "conv_id", *_TURN_ORDER, least(size, lit(part_chars)).alias("size")
    )
    return (
        OrderedGroups.of(sizes.distinct(), ["conv_id"], _TURN_ORDER)
        .with_running(before=sum_before("size"))
        .rows.select(
            "conv_id", *_TURN_ORDER, floor(col("before") / part_chars).alias("part")
        )
        .where(col("part") > 0)
    )


def _get_speakers_per_part(turns: DataFrame, overflow_turns: DataFrame) -> DataFrame:
    """Return one row per speaker and ``part`` for each multi-part conversation."""
    parts = overflow_turns.select(
        "conv_id", explode(array(lit(0), "part")).alias("part")
    ).distinct()
    return prepare_for_skew_join(parts).join(
        turns.select("conv_id", "speaker").distinct(), "conv_id"
    )


def _render_turn(turn: Column, system_speakers: Column) -> Column:
    is_assistant = turn["speaker"] == col("perspective")
    name = translate(_escape_special_tokens(turn["speaker"]), "\r\n", "  ")
    role = (
        when(is_assistant, "assistant")
        .when(array_contains(system_speakers, turn["speaker"]), "system")
        .otherwise(concat(lit("user name="), name))
    )
    return struct(
        is_assistant.alias("own"),
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        concat(turn["text"], lit(TURN_END)).alias("body"),
    )


def _concat_turn(rendered: Column) -> Column:
    return concat(rendered["header"], rendered["body"], lit("\n"))


def _loss_spans(rendered: Column) -> Column:
    def append_turn(state: Column, turn: Column) -> Column:
        start = state["done"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(state["spans"], _span(start, end))
        return _span_state(
            end + 1, when(turn["own"], extended_spans).otherwise(state["spans"])
        )

    return aggregate(
        rendered, _initial_span_state(), append_turn, lambda state: state["spans"]
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _span_state(offset: Column, spans: Column) -> Column:
    """Build the accumulator: the current code point ``offset`` and the loss ``spans`` so far."""
    return struct(offset.alias("done"), spans.alias("spans"))


def _initial_span_state() -> Column:
    return _span_state(lit(0), array().cast("array<struct<start: int, end: int>>"))


def _escape_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = replace(text, lit(token), lit(f"< {token[1:]}"))
    return text
