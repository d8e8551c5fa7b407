"""Tests for the conversation trie against a dictionary of all prefixes, using synthetic turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockledger.frames import create_small_dataframe
from stockledger.llm import radix_tree
from stockledger.llm.corpus import SCHEMAS
from stockledger.llm.jobs import find_shared_chat_prefixes
from stockledger.llm.prefix_trie import build_trie
from tests.llm.corpora import read_sample_table, with_clashing_columns
from tests.support import sort_rows, rows


def reference_trie(conversations: dict) -> list[tuple]:
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            conv_ids[turns[:depth]].append(conv_id)
            children[turns[: depth - 1] if depth else None].add(turns[:depth])

    def count_words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def build_node_row(node):
        terminal_ids = ",".join(
            str(c) for c in conv_ids[node] if len(conversations[c]) == len(node)
        )
        return (
            conv_ids[node][0],
            len(node),
            conv_ids[node[:-1]][0] if node else None,
            len(conv_ids[node]),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(conv_ids[descendant]) - 1) * count_words(descendant)
                for descendant in get_subtree(node)
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
            count_words(node),
        )

    return sort_rows(map(build_node_row, conv_ids))


def make_turns_df(spark, turns):
    return create_small_dataframe(spark, turns, SCHEMAS["conversations"])


def collect_trie(spark, conversations: dict, **options) -> list[tuple]:
    turn_rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = create_small_dataframe(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return rows(build_trie(make_turns_df(spark, turn_rows[::-1]), ids_df, **options))


def iter_descendants(node):
    yield node
    for child in node.children():
        yield from iter_descendants(child)


@given(st.lists(st.lists(st.sampled_from([0, 1, 128, 255]), max_size=6).map(bytes)))
def test_radix_tree_has_nodes_only_where_keys_end_or_branch(keys):
    paths = [
        node.key[: node.depth]
        for node in iter_descendants(radix_tree.RadixTree(keys).root)
    ]
    next_bytes = defaultdict(set)
    for key in keys:
        for depth, byte in enumerate(key):
            next_bytes[key[:depth]].add(byte)
    assert paths == sorted(
        {b"", *keys, *(path for path, b in next_bytes.items() if len(b) > 1)}
    )


def test_node_layout_grows_with_child_count():
    tree = radix_tree.RadixTree()
    capacity_by_layout = {}
    first_bytes = random.Random(0).sample(range(256), 256)
    for count, byte in enumerate(first_bytes, 1):
        tree.insert(bytes([byte, 0]))
        tree.insert(bytes([byte, 1]))
        capacity_by_layout[type(tree.root.branches).__name__] = count
        assert [child.key[0] for child in tree.root.children()] == sorted(
            first_bytes[:count]
        )
    assert capacity_by_layout == {
        "Sorted4": 4,
        "Sorted16": 16,
        "Indexed48": 48,
        "Direct256": 256,
    }
    assert len(list(iter_descendants(tree.root))) == 1 + 3 * 256


@pytest.mark.parametrize(
    "range_turns, segment_turns", [(1, 3), (7, 99), (60, 2), (10**6, 1)]
)
def test_trie_is_independent_of_range_and_segment_sizes(
    spark, range_turns, segment_turns
):
    rng = random.Random(range_turns)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "tell me\nmore"), ("", "")]
    conversations = {
        conv_id: rng.choices(turns, [6, 1, 2, 1], k=rng.randint(0, 6))
        for conv_id in rng.sample(range(-20, 2000), 150)
    }
    conversations |= dict.fromkeys(range(9_950, 10_050), turns[:3])
    actual = collect_trie(
        spark, conversations, range_turns=range_turns, segment_turns=segment_turns
    )
    assert actual == reference_trie(conversations)


def test_very_long_conversations_and_texts(spark):
    turns = [("user", f"turn {n}") for n in range(5_000)]
    actual = collect_trie(
        spark, {1: turns, 2: [*turns[:3_000], ("user", "word " * 200_000)]}
    )
    assert len(actual) == 5_002
    assert actual[0][:7] == (1, 0, None, 2, 1, 2, 6_000)
    assert (actual[-1][:3], actual[-1][-1]) == ((2, 3_001, 1), 200_000)


@pytest.mark.parametrize("segment_turns", [2, 99])
def test_handles_edge_case_rows(spark, segment_turns):
    turns = [
        *((1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "b")),
        *((2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "assistant", "z")),
        *((3, 0, "a", "b:c"), (4, 0, "a:b", "c"), (None, 0, "user", "lost")),
    ]
    turns_df = with_clashing_columns(make_turns_df(spark, turns))
    assert rows(build_trie(turns_df, segment_turns=segment_turns)) == reference_trie(
        {
            1: [("", ""), ("user", "b"), ("user", "b")],
            2: [("", ""), ("assistant", "z"), ("user", "b")],
            3: [("a", "b:c")],
            4: [("a:b", "c")],
        }
    )


def test_no_turns(spark):
    assert build_trie(make_turns_df(spark, [])).isEmpty()
    assert collect_trie(spark, {5: []}) == reference_trie({5: []})


def test_job_matches_reference_on_sample_data(spark, data_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_sample_table(data_dir / "sf0.1", "conversations"), key=lambda r: r["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert rows(
        find_shared_chat_prefixes(spark, str(data_dir / "sf0.1"))
    ) == reference_trie(conversations)
