"""Format conversations for training with any chat template, treating the template as a black box.

A template is a function from a list of (role, text) pairs to a string. It is called on successive
prefixes of a conversation, and the suffix added to the previous output is the span of the new turn.
The turn's text span is the part of it that changes when the text is replaced with a probe. If an output
doesn't start with the previous one, the template rewrites history: this is flagged, and text spans are
then located in the final output only.

Turns are ordered by ``turn`` (nulls last), role and text. Duplicate rows are kept as separate turns.
A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.llm.chat_template import Turn, parse, render, unescape
from ratecast.llm.documents import text_or_empty
from ratecast.operators.lookups import lookup
from ratecast.operators.running_totals import with_exclusive_running_total
from ratecast.sources.workspace import checkpoint

Template = Callable[[Sequence[Turn]], str]

SEGMENT_TURNS = 64
CONTEXT_TURNS = 2
TURN_NUMBERS_PER_TASK = 256
RENDERED_SCHEMA = (
    "formatted string, rewrites_history boolean, "
    "spans array<struct<role: string, start: long, stop: long, text_start: long, text_stop: long, in_loss: boolean>>"
)
DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "rewrites_history boolean"
)
# Placeholder texts. Using two ensures that at least one differs from a text's first character, and one from its last.
_PROBE_TEXTS = ("a", "b")


def format_chats(
    turns: DataFrame,
    template: Template = render,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return ``formatted``, ``spans``, ``rewrites_history`` and ``is_whole`` per ``conv_id`` and ``segment``.

    Span offsets are in code points; ``start`` and ``stop`` are null if history is rewritten. The loss mask
    covers ``text_start:text_stop`` of the spans flagged ``in_loss``, whose role is in ``loss_roles``.

    A conversation longer than ``segment_turns`` is split into segments that are rendered in parallel,
    each with two turns of context on either side. Concatenating them in order gives the full rendering,
    even if history is rewritten, provided that the template needs no more lookbehind or lookahead than
    that. If it does, increase ``segment_turns``.
    """

    def render_segment(roles: list[str], texts: list[str], segment: int) -> tuple:
        first_turn = CONTEXT_TURNS if segment else 0
        return locate_turns(
            list(zip(roles, texts)),
            template,
            loss_roles,
            slice(first_turn, first_turn + segment_turns),
        )

    if segment_turns < CONTEXT_TURNS:
        raise ValueError(f"A segment needs at least {CONTEXT_TURNS} turns.")
    grouped = _segment_turns(turns, segment_turns).groupBy(
        "conversation", "segment", "is_whole"
    )
    segments = grouped.agg(sort_array(collect_list("message")).alias("messages"))
    rendered = udf(render_segment, RENDERED_SCHEMA, useArrow=True)(
        "messages.role", "messages.text", "segment"
    )
    return segments.withColumn("rendered", rendered).select(
        "conversation.conv_id", "segment", "is_whole", "rendered.*"
    )


def locate_turns(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
    turn_slice: slice = slice(None),
) -> tuple[str, bool, list[tuple]]:
    """Return the ``RENDERED_SCHEMA`` fields for ``turns[turn_slice]``, using the other turns only as context."""
    first_turn, stop_turn, _ = turn_slice.indices(len(turns))
    output = template(turns[:first_turn]) if first_turn else ""
    boundaries, text_spans, rewrites_history = [len(output)], [], False
    for num_turns in range(first_turn + 1, len(turns) + 1):
        prev_output, output = output, template(turns[:num_turns])
        rewrites_history |= not output.startswith(prev_output)
        if output == prev_output:
            # The turn may have replaced an identical one, which is only detectable by changing its text.
            role, text = turns[num_turns - 1]
            rewrites_history |= not template(
                [*turns[: num_turns - 1], (role, f"{text}?")]
            ).startswith(prev_output)
        boundaries.append(len(output))
        text_spans.append(
            _find_text_span(
                turns[:num_turns], num_turns - 1, template, output, prev_output
            )
        )

    turn_spans, segment_start, segment_end = (
        list(pairwise(boundaries)),
        boundaries[0],
        boundaries[stop_turn - first_turn],
    )
    if rewrites_history:
        text_spans = [
            _find_text_span(turns, turn_idx, template, output)
            for turn_idx in range(first_turn, stop_turn)
        ]
        turn_spans = [(None, None)] * len(text_spans)
        segment_start, segment_end = (
            _find_turns_end(turns, num_turns, template, output)
            for num_turns in (first_turn, stop_turn)
        )

    def to_segment_offset(offset: int | None) -> int | None:
        return (
            None
            if offset is None
            else min(max(offset, segment_start), segment_end) - segment_start
        )

    spans = [
        (role, *map(to_segment_offset, turn_span + text_span), role in loss_roles)
        for (role, _), turn_span, text_span in zip(
            turns[turn_slice], turn_spans, text_spans
        )
    ]
    return output[segment_start:segment_end], rewrites_history, spans


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Parse conversations rendered with the default template, and return one ``DIGESTS_SCHEMA`` row for each.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each turn. ``loss_sha256`` covers
    all unescaped text under the loss mask. The segments of a long conversation are streamed in order.
    """
    schema = StructType.fromDDL(DIGESTS_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        rows = (
            (conv_id, *_digest_segments(group))
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        for chunk in batched(rows, 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), to_arrow_schema(schema))

    segmented_chats = (
        chats.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return (
        chats.where("is_whole")
        .mapInArrow(digest_partition, schema)
        .union(segmented_chats.mapInArrow(digest_partition, schema))
    )


def _segment_turns(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each ``message`` to a segment, copying those near a boundary into the adjacent segment as context."""
    message = struct(
        isnull("turn"),
        "turn",
        expr("coalesce(role, '') AS role"),
        text_or_empty().alias("text"),
    )
    conversation = struct(col("conv_id").cast("long").alias("conv_id"))
    messages = turns.select(
        conversation.alias("conversation"), message.alias("message")
    )
    turn_counts = messages.groupBy("conversation").agg(count("*").alias("length"))
    messages = lookup(
        messages,
        checkpoint(turn_counts.where(col("length") > segment_turns)),
        ["conversation"],
        "left",
    )
    short_chats = messages.where("length IS NULL").selectExpr(
        "conversation", "message", "0L AS segment", "true AS is_whole"
    )

    turn_bucket = expr(
        f"struct(message.turn IS NULL, message.turn DIV {TURN_NUMBERS_PER_TASK})"
    )
    long_chats = messages.where("length IS NOT NULL").withColumn("section", turn_bucket)
    indexed = with_exclusive_running_total(
        long_chats,
        lit(1),
        "place",
        group=["conversation"],
        section="section",
        order=["message"],
    )
    context_start = f"greatest(place - {CONTEXT_TURNS}, 0)"
    context_end = f"least(place + {CONTEXT_TURNS}, length - 1)"
    segments_expr = f"sequence({context_start} DIV {segment_turns}, {context_end} DIV {segment_turns})"
    return short_chats.union(
        indexed.selectExpr(
            "conversation", "message", f"explode({segments_expr})", "false"
        )
    )


def _find_text_span(
    turns: Sequence[Turn],
    turn_idx: int,
    template: Template,
    output: str,
    known_prefix: str = "",
) -> tuple[int, int]:
    """Return the span of ``output`` that depends on the text at ``turn_idx``, or an empty span if there is none."""
    probed_turns = (
        [*turns[:turn_idx], (turns[turn_idx][0], probe), *turns[turn_idx + 1 :]]
        for probe in _PROBE_TEXTS
    )
    outputs = [output, *map(template, probed_turns)]
    start = (
        len(known_prefix)
        if all(variant.startswith(known_prefix) for variant in outputs)
        else 0
    )
    start += len(commonprefix([variant[start:] for variant in outputs]))
    return start, len(output) - len(
        commonprefix([variant[start:][::-1] for variant in outputs])
    )


def _find_turns_end(
    turns: Sequence[Turn], num_turns: int, template: Template, output: str
) -> int:
    """Return where the first ``num_turns`` turns end in the full ``output``, even if later turns rewrote them.

    The offset is after the last of their texts still present, and after the closing delimiters it had as the final turn.
    """
    if num_turns in (0, len(turns)):
        return len(output) if num_turns else 0
    for turn_idx in reversed(range(num_turns)):
        start, stop = _find_text_span(turns, turn_idx, template, output)
        if start < len(output):
            prefix_output = template(turns[: turn_idx + 1])
            closing = prefix_output[
                _find_text_span(
                    turns[: turn_idx + 1], turn_idx, template, prefix_output
                )[1] :
            ]
            return stop + len(commonprefix([closing, output[stop:]]))
    return len(commonprefix([template([]), output]))


def _digest_segments(segments: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        formatted = segment["formatted"]
        turns = parse(formatted)
        loss_parts = (
            formatted[span["text_start"] : span["text_stop"]]
            for span in segment["spans"]
            if span["in_loss"]
        )
        loss_text = "".join(map(unescape, loss_parts))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        rewrites_history |= segment["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
