"""Tests for chat formatting using round trips and templates with known spans. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm.chat import (
    CONTEXT_TURNS,
    compute_chat_digests,
    format_chats,
    locate_turns,
)
from ratecast.llm.chat_template import escape, parse, render, unescape
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKUP_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    " [/INST]",
    "[REPLY] ",
    " [TEXT] ",
    "[/ROLE]",
    "INST]",
    "s>",
    *"[<\\/ab \n😀",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=8).map(
    "".join
)
CHAT_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
        ADVERSARIAL_TEXT_STRATEGY,
    ),
    max_size=5,
)
SAMPLE_CHAT = [
    ("user", "Why?"),
    ("assistant", "(hm) So."),
    ("user", "Sure?"),
    ("assistant", "(well) Yes."),
]


def forgetful(turns) -> str:
    """Render a chat, stripping the parenthesized prefix from every turn except the last."""
    texts = [text.split(") ")[-1] for _, text in turns[:-1]] + [
        text for _, text in turns[-1:]
    ]
    return "".join(f"{role}: {text}\n" for (role, _), text in zip(turns, texts))


def without_old_results(turns) -> str:
    """Render a chat, omitting any tool turn that is not the last turn."""
    return render([turn for turn in turns[:-1] if turn[0] != "tool"] + list(turns[-1:]))


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return (
        len(turns),
        full_digest,
        len(loss_text),
        loss_digest,
        len(render(turns)),
        False,
    )


@settings(max_examples=400, deadline=None, database=None)
@given(CHAT_STRATEGY)
def test_adversarial_turns_round_trip_and_spans_cover_output(turns):
    assert parse(render(turns)) == turns
    formatted, rewrites_history, spans = locate_turns(turns, render, ["assistant"])
    assert not rewrites_history
    assert "".join(formatted[start:stop] for _, start, stop, *_ in spans) == formatted
    assert [
        (role, unescape(formatted[start:stop])) for role, _, _, start, stop, _ in spans
    ] == turns
    assert not any(
        control_token in escape(text)
        for _, text in turns
        for control_token in ("</s>", "[INST]", "[/INST]")
    )


def test_locates_text_transformed_by_template():
    def render_json(turns) -> str:
        return "".join(
            json.dumps({"role": role, "text": text.strip()}) + "\n"
            for role, text in turns
        )

    formatted, _, spans = locate_turns(
        [("user", ' "user" '), ("assistant", "")], render_json, ["assistant"]
    )
    assert [formatted[start:stop] for *_, start, stop, _ in spans] == [r"\"user\"", ""]
    assert [in_loss for *_, in_loss in spans] == [False, True]


def test_history_rewrite_is_flagged_and_loss_mask_uses_final_output(spark):
    turns = documents(
        spark,
        [(1, n, *turn) for n, turn in enumerate(SAMPLE_CHAT)] + [(2, 0, "user", "Hi")],
        TURNS_SCHEMA,
    )
    rewritten_chat, single_turn_chat = sorted(
        format_chats(turns, lambda chat: f"{len(chat)}:{render(chat)}").collect()
    )
    assert (rewritten_chat.rewrites_history, single_turn_chat.rewrites_history) == (
        True,
        False,
    )
    assert {span.start for span in rewritten_chat.spans} == {None}

    formatted, rewrites_history, spans = locate_turns(
        SAMPLE_CHAT, forgetful, ["assistant"]
    )
    assert rewrites_history and formatted == forgetful(SAMPLE_CHAT)
    assert [formatted[start:stop] for *_, start, stop, in_loss in spans if in_loss] == [
        "So.",
        "(well) Yes.",
    ]


def extract_loss_texts(formatted: str, spans) -> list[str]:
    return [formatted[start:stop] for *_, start, stop, in_loss in spans if in_loss]


@pytest.mark.parametrize("template", [forgetful, without_old_results, render])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*SAMPLE_CHAT, ("tool", "42"), ("assistant", "")]), max_size=12
    ),
    st.integers(2, 4),
)
def test_concatenated_segments_match_full_rendering_even_with_history_rewrites(
    template, turns, segment_size
):
    segments = []
    for start in range(0, len(turns), segment_size):
        context_size = min(start, CONTEXT_TURNS)
        window = turns[start - context_size : start + segment_size + CONTEXT_TURNS]
        segments.append(
            locate_turns(
                window,
                template,
                ["assistant"],
                slice(context_size, context_size + segment_size),
            )
        )
    full_text, _, spans = locate_turns(turns, template, ["assistant"])
    assert "".join(formatted for formatted, _, _ in segments) == full_text
    assert [
        text
        for formatted, _, segment_spans in segments
        for text in extract_loss_texts(formatted, segment_spans)
    ] == extract_loss_texts(full_text, spans)


def test_replacing_identical_turn_counts_as_history_rewrite():
    # Synthetic test data.
    turns = [("user", "Why?"), *[("tool", "42")] * 3]
    formatted, rewrites_history, _ = locate_turns(
        turns, without_old_results, ["assistant"], slice(0, 2)
    )
    assert (formatted, rewrites_history) == (render(turns[:1]), True)


def test_segment_end_is_not_rendered_as_conversation_end(spark):
    turns = documents(
        spark, [(1, n, *turn) for n, turn in enumerate(SAMPLE_CHAT * 3)], TURNS_SCHEMA
    )
    segments = sorted(
        format_chats(
            turns, lambda chat: f"{render(chat)}<end>", segment_turns=4
        ).collect()
    )
    assert [len(segment.spans) for segment in segments] == [4, 4, 4]
    assert (
        "".join(segment.formatted for segment in segments)
        == f"{render(SAMPLE_CHAT * 3)}<end>"
    )


@pytest.mark.parametrize("segment_turns", [64, 3])
def test_edge_case_and_long_conversations_round_trip(spark, segment_turns):
    long_chat = [(("user", "assistant")[n % 2], f"</s> {n}") for n in range(701)]
    rows = [(1, 5 * n - 900, *turn) for n, turn in enumerate(long_chat)]
    rows += [
        (2, None, "assistant", "last"),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 0, None, None),
    ]
    rows += [(None, 0, "assistant", random_text(1, 100_000))] * 2 + [
        (None, -(2**63), "tool", "42")
    ]
    chats_df = format_chats(
        with_conflicting_columns(documents(spark, rows, TURNS_SCHEMA)),
        segment_turns=segment_turns,
    )
    segments = sorted(chats_df.filter("conv_id = 1").collect())
    assert max(len(segment.spans) for segment in segments) == segment_turns
    assert "".join(segment.formatted for segment in segments) == render(long_chat)
    assert collect_sorted_rows(compute_chat_digests(chats_df)) == [
        (1, *expected_digests(long_chat)),
        (
            2,
            *expected_digests(
                [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
            ),
        ),
        (
            None,
            *expected_digests(
                [("tool", "42"), *[("assistant", random_text(1, 100_000))] * 2]
            ),
        ),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert compute_chat_digests(
        format_chats(documents(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_parse_rejects_text_outside_turn():
    with pytest.raises(ValueError, match="No turn begins"):
        parse("<s>[INST] unfinished")
