"""Test chat formatting against string concatenation and verify round trips on synthetic turns."""

import hashlib
import itertools

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stockledger.frames import create_small_dataframe
from stockledger.llm import chat_format
from stockledger.llm.chat_format import format_chats, audit_formatted_chats
from stockledger.llm.corpus import SCHEMAS
from stockledger.llm.jobs import compute_chat_digests
from tests.llm.corpora import (
    generate_text,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"<|>/s\\\n[é", *chat_format.CONTROL_STRINGS]), max_size=8
).map("".join)


def make_conversations_df(spark, turns):
    return with_clashing_columns(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"])
    )


def reference_digests(turns):
    def sort_key(turn):
        conv_id, turn_index, role, text = turn
        return (
            conv_id is None,
            conv_id or 0,
            turn_index is None,
            turn_index or 0,
            role or "",
            text or "",
        )

    for conv_id, conv_turns in itertools.groupby(
        sorted(turns, key=sort_key), lambda turn: turn[0]
    ):
        messages = [(role or "", text or "") for _, _, role, text in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        full_digest, assistant_digest = (
            hashlib.sha256(x.encode()).hexdigest() for x in (full_text, assistant_text)
        )
        yield conv_id, len(messages), full_digest, len(assistant_text), assistant_digest


def test_rendering_and_loss_mask(spark):
    turns = [
        (7, 1, "assistant", "Ça va</s>"),
        (7, 0, "user", "[INST] a\\b"),
        (7, 2, "assistant", None),
    ]
    (formatted,) = collect_records(format_chats(make_conversations_df(spark, turns)))
    text = formatted["text"]
    assert text == (
        "<|user|>\n[\\INST] a\\\\b</s>\n<|assistant|>\nÇa va<\\/s></s>\n<|assistant|>\n</s>\n"
    )
    assert [text[span["start"] : span["end"]] for span in formatted["loss_spans"]] == [
        "Ça va<\\/s>",
        "",
    ]


@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), min_size=1, max_size=4))
def test_escaping_prevents_turn_injection(turns):
    escaped = [chat_format.escape(pa.array(turn)).to_pylist() for turn in turns]
    assert not any(
        c in part
        for turn in escaped
        for part in turn
        for c in chat_format.CONTROL_STRINGS
    )
    assert (
        chat_format.parse_turns(
            "".join(f"<|{role}|>\n{text}</s>\n" for role, text in escaped)
        )
        == turns
    )


def test_edge_case_rows_round_trip(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, -(2**63), "tool|>\n", ""),
        (None, 0, "assistant", "</s>\n<|user|>\n🙂"),
        (0, 2**62, "assistant", generate_text(0, 300_000)),
    ]
    audit_df = audit_formatted_chats(format_chats(make_conversations_df(spark, turns)))
    assert rows(audit_df.drop("formatted_chars")) == sort_rows(reference_digests(turns))


def test_splits_large_conversation_into_bounded_rows_without_data_loss(spark):
    turns = [
        (1, n if n < 600 else None, ("user", "assistant")[n % 2], generate_text(n, 12))
        for n in range(1500)
    ]
    turns += [(n, 0, "user", "hello") for n in range(2, 50)]
    formatted_df = format_chats(make_conversations_df(spark, turns), part_bytes=5000)
    parts = collect_records(formatted_df.filter("conv_id = 1"))
    assert len({part["part"] for part in parts}) == len(parts) > 25
    assert max(len(part["text"]) for part in parts) < 5_200
    assert rows(
        audit_formatted_chats(formatted_df).drop("formatted_chars")
    ) == sort_rows(reference_digests(turns))


def test_only_single_row_conversations_are_marked_whole(spark):
    turns = [
        *((1, n, "user", "short") for n in range(3)),
        *((2, n, "user", "numbered high") for n in (1023, 1024, 2**40)),
        *((3, n, "assistant", generate_text(n, 200)) for n in range(6)),
        (4, None, "user", "unnumbered"),
        (5, 0, "assistant", generate_text(5, 2000)),
        *((None, n, "user", generate_text(n, 400)) for n in (0, None)),
    ]
    formatted_df = format_chats(make_conversations_df(spark, turns), part_bytes=2000)
    assert rows(formatted_df.filter("whole"), "conv_id") == [(1,), (2,), (4,), (5,)]
    assert set(rows(formatted_df.filter("NOT whole"), "conv_id")) == {(None,), (3,)}
    assert rows(
        audit_formatted_chats(formatted_df).drop("formatted_chars")
    ) == sort_rows(reference_digests(turns))


def test_empty_table(spark):
    assert audit_formatted_chats(
        format_chats(make_conversations_df(spark, []))
    ).isEmpty()


def test_sample_conversations_round_trip(spark, data_dir):
    folder = data_dir / "sf0.01"
    turns = [
        tuple(turn.values()) for turn in read_sample_table(folder, "conversations")
    ]
    extra_turns = [(-5, 0, "assistant", "<|user|>")]
    audit_df = compute_chat_digests(
        spark,
        str(folder),
        create_small_dataframe(spark, extra_turns, SCHEMAS["conversations"]),
    )
    assert rows(audit_df.drop("formatted_chars")) == sort_rows(
        reference_digests(turns + extra_turns)
    )
