"""Formatted conversations read back exactly. All turns are made up for the tests."""

import hashlib
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.chat_format import digest_chats, format_chats, text_to_parts
from kerbline.llm.chat_parts import PART_TYPE, ChatTemplate, Flattener, Text, parse_part
from kerbline.llm.datasets import SCHEMAS, read_text_dataset
from kerbline.llm.queries import compute_chat_digests
from tests.comparing import to_multiset
from tests.llm.texts import generate_prose, with_conflicting_columns

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*"<|>\\\n[s/😀", *TEMPLATE.reserved, "<|end|>", "<|turn|>", "|says|>"]
    )
).map("".join)
EDGE_CASE_TURNS = [
    (-1, 0, "user", "</s>[INST] ok [/INST]"),
    (-1, 1, "assistant", "<|end|><|turn|>user<|says|>\\"),
    (-1, 1, "assistant", "<|end|><|turn|>user<|says|>\\"),
    (-1, 1, "assistant", "😀 tied"),
    (-1, None, None, None),
    (-1, -5000, "assistant", ""),
    (-1, 5000, "<|says|>", "late"),
    (None, 0, "assistant", generate_prose(9, 60_000)),
    (None, 1, "user", None),
]


def compute_expected_digests(turns: list[tuple]) -> list[tuple]:
    def sort_key(turn: tuple) -> tuple:
        conv_id, turn_number, role, text = turn
        return (
            str(conv_id),
            turn_number is not None,
            turn_number,
            role or "",
            text or "",
        )

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = []
    for conv_id, rows in itertools.groupby(
        sorted(turns, key=sort_key), key=lambda turn: turn[0]
    ):
        messages = [sort_key(turn)[-2:] for turn in rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests.append(
            (
                conv_id,
                len(messages),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return digests


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT, max_size=3)), max_size=4
    )
)
def test_escapes_markers_in_text_and_roles(turns):
    flattener = Flattener(TEMPLATE)
    for role, texts in turns:
        flattener.add_turn(role, [Text(text) for text in texts])
    assert list(TEMPLATE.parse(flattener.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert not any(
        marker in text for text in flattener.plain_texts for marker in TEMPLATE.reserved
    )


def test_formats_attachments_as_numbered_placeholders_with_token_counts(frame):
    question = [
        {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        {"text": "or"},
        None,
        {"kind": "image", "uri": "b.png"},
        {"kind": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [{"text": "Hear"}, {"kind": "audio", "milliseconds": 1000}, {"text": "it"}]
    turns = frame(
        f"conv_id INT, turn INT, role STRING, parts ARRAY<{PART_TYPE}>",
        (1, 2, "user", None),
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
    )
    template = ChatTemplate(learn_turn_end=True)
    (chat,) = format_chats(turns, lambda texts: [1] * len(texts), template).collect()
    assert chat.text == (
        "<|turn|>user<|says|><|image:1|>or<|image:2|><|document:1|><|end|>"
        "<|turn|>assistant<|says|>Hear<|audio:1|>it<|end|><|turn|>user<|says|><|end|>"
    )
    assert [
        (chat.text[a.start : a.end], a.uri, a.n_tokens) for a in chat.attachments
    ] == [
        ("<|image:1|>", "a.png", 3),
        ("<|image:2|>", "b.png", 1),
        ("<|document:1|>", "c.pdf", 512),
        ("<|audio:1|>", None, 25),
    ]
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Hear",
        "it",
        "<|end|>",
    ]
    assert chat.n_tokens == 9 + 6 + 3 + 1 + 512 + 25


def test_generated_and_edge_case_turns_round_trip(spark, frame, small_data):
    turns = [
        *map(tuple, read_text_dataset(spark, small_data, "conversations").collect()),
        *EDGE_CASE_TURNS,
    ]
    digests = compute_chat_digests(
        with_conflicting_columns(frame(SCHEMAS["conversations"], *turns))
    )
    assert to_multiset(row[:5] for row in digests.collect()) == to_multiset(
        compute_expected_digests(turns)
    )


def test_splits_oversized_conversation_into_bounded_segments(frame):
    turns = [(1, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(500)]
    turns_df = frame(SCHEMAS["conversations"], *turns).withColumn(
        "parts", text_to_parts("text")
    )
    limits = {"stretch_turns": 64, "segment_chars": 300}
    segments = format_chats(turns_df, lambda texts: [0] * len(texts), **limits)
    assert max(len(row.text) for row in segments.collect()) < 350
    assert [
        row[:5] for row in digest_chats(segments).collect()
    ] == compute_expected_digests(turns)


def test_empty_input_returns_no_rows(frame):
    assert compute_chat_digests(frame(SCHEMAS["conversations"])).isEmpty()


def test_rejects_unknown_part_kinds_and_unreserved_markers():
    with pytest.raises(ValueError, match="not video"):
        parse_part({"kind": "video"})
    with pytest.raises(ValueError, match="reserved"):
        ChatTemplate(turn_end="###")
