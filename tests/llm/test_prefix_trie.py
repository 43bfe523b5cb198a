"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from scenebook.llm import prefix_trie, queries
from scenebook.operators import skew
from tests.llm import corpus
from tests.support import assert_same_rows, rows, values

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turn_rows(*turns):
    return [dict(zip(TURN_SCHEMA.names, turn, strict=True)) for turn in turns]


def frame(spark, turns):
    return spark.createDataFrame(pa.Table.from_pylist(turns, TURN_SCHEMA)).repartition(
        3
    )


def group_turns_by_conversation(turns):
    """Map each conversation ID to an ordered tuple of its (role, text) turns."""
    turns_by_conv = defaultdict(list)
    for turn in turns:
        if turn["conv_id"] is not None:
            sort_key = turn["turn"] is not None, turn["turn"]
            turns_by_conv[turn["conv_id"]].append(
                (*sort_key, turn["role"] or "", turn["text"] or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns_by_conv.items()
    }


def reference_report(conversations):
    conv_ids_by_prefix = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_prefix if node)
    for node, conv_ids in conv_ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode().split()) if node else 0
            )

    def build_report_row(node, conv_ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        return {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": child_counts[node],
            "n_leaves": leaf_counts[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }

    return [build_report_row(*item) for item in conv_ids_by_prefix.items()]


def make_branching_turns(seed):
    """Generate turn rows for conversations that branch at varying depths, plus edge cases.

    A third of the conversations are duplicates of a single conversation.
    """
    rng = Random(seed)
    transcripts = [[("user", "same opening")] * 3]
    for _ in range(120):
        parent = rng.choice(transcripts)
        n_new_turns = rng.randrange(14)
        new_turns = [
            (rng.choice(["user", "", None]), rng.choice(corpus.EDGE_CASE_TEXTS))
            for _ in range(n_new_turns)
        ]
        transcripts.append(
            parent[: rng.randint(len(parent) // 2, len(parent))] + new_turns
        )
    conv_ids = rng.sample(range(-50, 200), 180)
    conversations = zip(conv_ids, transcripts + transcripts[:1] * 59, strict=True)
    turns = [
        (conv_id, 2 * n, *turn)
        for conv_id, conv_turns in conversations
        for n, turn in enumerate(conv_turns)
    ]
    turns += [
        (300, 1, "user", "～"),
        (300, 1, "user", "😀"),
        (300, None, "z", "first"),
        (300, 1, "a", "zz"),
    ] * 2
    turns += [
        (301, n, *turn)
        for n, turn in enumerate(
            [*[("z", "first")] * 2, *[("a", "zz")] * 2, ("user", "～")]
        )
    ]
    turns += [(302, 0, "a:", "b"), (303, 0, "a", ":b"), (None, 0, "user", "of nobody")]
    return make_turn_rows(
        *turns,
        *(
            (conv_id, 0, "user", corpus.prose(1, 50_000))
            for conv_id in (2**62, -(2**62))
        ),
    )


@pytest.mark.parametrize("band_height", [2, 8, 100])
def test_trie_matches_reference_for_any_band_height(spark, band_height):
    turns = make_branching_turns(seed=band_height)
    turns_df = corpus.with_conflicting_columns(
        frame(spark, turns), "depth", "count", "place", "tie_break", "high"
    )
    with patch.object(prefix_trie, "RUN_LENGTH", 7):
        trie = prefix_trie.build_trie(prefix_trie.steps(turns_df), band_height)
        assert_same_rows(
            trie.report(), reference_report(group_turns_by_conversation(turns))
        )


def test_trie_matches_reference_with_sliced_conversations_and_broadcast_disabled(
    spark, small_slices
):
    turns = make_branching_turns(seed=1) + make_turn_rows(
        *((400 + c, n, "user", "again") for c in (0, 1) for n in range(90 + c))
    )
    with patch.object(skew, "MAX_BROADCAST_ROWS", 0):
        steps = prefix_trie.steps(frame(spark, turns))
    assert_same_rows(
        prefix_trie.build_trie(steps).report(),
        reference_report(group_turns_by_conversation(turns)),
    )


def test_with_last_turns_joins_each_node_to_its_last_turn(spark):
    turns = [
        (1, 0, "user", "hello there"),
        (1, 1, "bot", "hi"),
        (2, 0, "user", "hello there"),
        (2, 1, "bot", None),
    ]
    turns_df = frame(spark, make_turn_rows(*turns))
    nodes_df = prefix_trie.build_trie(prefix_trie.steps(turns_df)).with_last_turns(
        turns_df
    )
    assert values(nodes_df, "depth", "conv_id", "text", "n_leaves", "saved_tokens") == [
        (0, 1, None, 2, 2),
        (1, 1, "hello there", 2, 2),
        (2, 1, "hi", 1, 0),
        (2, 2, "", 1, 0),
    ]


def test_conversation_prefixes_matches_reference_on_sample_data(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    expected = reference_report(
        group_turns_by_conversation(
            rows(queries.read_table(spark, data_dir, "conversations"))
        )
    )
    assert_same_rows(queries.conversation_prefixes(spark, data_dir), expected)
