from collections import defaultdict
from itertools import groupby
from os.path import commonprefix
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from scenebook.llm import suffix_dedup
from scenebook.llm.suffix_arrays import longest_previous_factors, build_suffix_arrays
from scenebook.llm.suffix_dedup import SubstringDedupConfig, remove_repeated_substrings
from scenebook.operators import skew
from tests.llm import corpus
from tests.support import rows


@settings(deadline=None, database=None)
@given(some.text("ab", min_size=1, max_size=60), some.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, min_length):
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, [*suffix_array[1:], len(text)])
    ]
    lengths, sources = longest_previous_factors(
        np.array(suffix_array), np.array(lcp), min_length
    )
    for pos, length, source in zip(suffix_array, lengths, sources):
        longest = max(
            (
                len(commonprefix([text[pos:], text[prev_pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        assert length == (longest if longest >= min_length else 0)
        assert (
            not length
            or suffix_array[source] < pos
            and text.startswith(text[pos : pos + length], suffix_array[source])
        )


def test_suffix_arrays_are_sorted_with_correct_lcp_lengths():
    matrix = np.random.default_rng(1).integers(3, size=(200, 9), dtype=np.uint8)
    groups = np.repeat([1, 2, 5], [99, 1, 100])
    for column, (suffix_array, lcp) in zip(
        range(5, -1, -1), build_suffix_arrays(matrix, groups, 5), strict=True
    ):
        suffixes = [[groups[row], *matrix[row, column:]] for row in suffix_array]
        assert suffixes == sorted(suffixes)
        assert list(lcp) == [
            max(len(commonprefix(pair)) - 1, 0)
            for pair in zip(suffixes, [*suffixes[1:], []])
        ]


def brute_force_suffix_dedup(docs, repeats):
    """Compute each document's retained bytes and removed spans by indexing every byte window."""
    doc_bytes = {
        doc: (doc[1] or "").encode()
        for doc in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0] or 0))
    }
    window_index = defaultdict(list)
    removal_masks = {doc: np.zeros(len(text), bool) for doc, text in doc_bytes.items()}
    for doc, text in doc_bytes.items():
        for pos in range(len(text) - repeats.min_length + 1):
            window_index[text[pos : pos + repeats.min_length]].append((doc, pos))
    for occurrences in window_index.values():
        for doc, pos in (
            occurrences[repeats.keep_first :] if len(occurrences) > 1 else []
        ):
            removal_masks[doc][pos : pos + repeats.min_length] = True

    def build_expected_row(doc):
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(doc_bytes[doc])), removal_masks[doc].__getitem__
            )
            if is_removed
        ]
        retained = np.frombuffer(doc_bytes[doc], np.uint8)[
            ~removal_masks[doc]
        ].tobytes()
        return (
            doc[0],
            len(doc_bytes[doc]),
            len(doc_bytes[doc]) - len(retained),
            [(run[0], run[-1] + 1) for run in runs],
            retained,
        )

    return corpus.sort_rows(map(build_expected_row, docs))


def brute_force_repeated_word_counts(docs, passage_words, keep_first):
    """Count the words in each document's repeated passages by indexing every word n-gram."""
    ngram_index = defaultdict(list)
    repeated_positions = {doc: set() for doc in docs}
    for doc in sorted(
        repeated_positions, key=lambda doc: (doc[0] is not None, doc[0] or 0)
    ):
        words = (doc[1] or "").encode().split()
        for pos in range(len(words) - passage_words + 1):
            ngram_index[tuple(words[pos : pos + passage_words])].append((doc, pos))
    for occurrences in ngram_index.values():
        for doc, pos in occurrences[keep_first:] if len(occurrences) > 1 else []:
            repeated_positions[doc].update(range(pos, pos + passage_words))
    return [len(repeated_positions[doc]) for doc in docs]


def found(spark, docs, repeats):
    deduplicated = rows(
        remove_repeated_substrings(
            corpus.with_conflicting_columns(corpus.frame(spark, docs), "kept", "spans"),
            repeats,
        )
    )
    corpus.assert_columns_preserved(deduplicated[0])
    return corpus.sort_rows(
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_removed"],
            [tuple(span.values()) for span in r["removed_spans"]],
            r["kept"],
        )
        for r in deduplicated
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_400_byte_duplicates_and_keeps_399_byte_duplicates(spark, keep_first):
    passage = corpus.prose(1, 300)
    long_text = corpus.prose(2, 60_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "[]"),
        *(passage[1000:1200], passage[1200:1400], passage[1000:1400]),
        *(
            "a" * 400,
            "b" * 401,
            "xyz" * 500,
            "é" + "ü" * 250,
            "è" + "ü" * 250,
            "\x00" * 450,
        ),
        *(long_text, long_text[200_000:201_000] + "!" + long_text[:800]),
    ]
    duplicate_text = corpus.prose(3, 100)
    docs = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, corpus.prose(4, 100)),
        (None, "b" * 400),
    ]
    repeats = SubstringDedupConfig(keep_first=keep_first)
    assert found(spark, docs, repeats) == brute_force_suffix_dedup(docs, repeats)


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(24, True, max_group=3),
        SubstringDedupConfig(13, False, max_group=2),
        SubstringDedupConfig(9, True),
    ],
)
def test_refining_skewed_keys_preserves_results(spark, small_slices, repeats):
    rng = Random(5)

    def random_text(length_limit):
        return "".join(rng.choices("ab\x00", k=rng.randrange(length_limit)))

    passages = [random_text(80) for _ in range(4)]
    texts = [
        random_text(40) + rng.choice(passages)[rng.randrange(9) :] + random_text(40)
        for _ in range(120)
    ]
    docs = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    docs += docs[:30]
    assert found(spark, docs, repeats) == brute_force_suffix_dedup(docs, repeats)


@pytest.mark.parametrize("pattern", [b" ", b"-=", b"and so on, "])
def test_long_periodic_run_produces_few_segments(pattern):
    batch = pa.record_batch({"doc": [1], "origin": [0], "data": [pattern * 200_000]})
    segments = suffix_dedup._build_segments(
        batch, SubstringDedupConfig(), SubstringDedupConfig().n_offsets
    )
    assert len(segments["key"]) <= 4
    assert segments["n_windows"].sum() == len(pattern) * 200_000 - 399


@pytest.mark.parametrize(("keep_first", "broadcast_rows"), [(True, 1000), (False, 0)])
def test_interrupted_runs_and_large_groups_match_brute_force(
    spark, keep_first, broadcast_rows
):
    rng = Random(6)

    def random_periodic_run():
        return "".join(rng.choices("abc", k=rng.randint(1, 7))) * rng.randrange(40)

    docs = [
        (
            doc_id,
            "".join(random_periodic_run() + rng.choice(["", "x"]) for _ in range(4)),
        )
        for doc_id in range(80)
    ]
    repeats = SubstringDedupConfig(24, keep_first)
    with patch.object(suffix_dedup, "COMMON_KEY_ROWS", 3), patch.object(
        skew, "MAX_BROADCAST_ROWS", broadcast_rows
    ):
        assert found(spark, docs, repeats) == brute_force_suffix_dedup(docs, repeats)


@pytest.mark.parametrize(
    ("repeats", "passage_words"),
    [
        (SubstringDedupConfig(24, True), 7),
        (SubstringDedupConfig(40, False, max_group=3), 9),
    ],
)
def test_repeated_passage_word_counts_are_exact_and_do_not_affect_dedup(
    spark, repeats, passage_words
):
    rng = Random(7)
    passages = [corpus.words(rng, 25) for _ in range(4)] + [["again"] * 30]

    def random_text():
        doc_words = corpus.words(rng, rng.randrange(30), 600)
        shared_passage = rng.choice(passages)
        pos = rng.randrange(len(doc_words) + 1)
        doc_words[pos:pos] = shared_passage[
            rng.randrange(15) : rng.randrange(15, 31)
        ] * rng.randint(1, 2)
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in doc_words)

    docs = list(enumerate(corpus.EDGE_CASE_TEXTS + [random_text() for _ in range(150)]))
    docs += [
        *docs[:40],
        (None, random_text()),
        (500, corpus.prose(5)),
        (500, corpus.prose(5)),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.frame(spark, docs), "spans", "n_passage_words"
    )
    deduplicated = rows(remove_repeated_substrings(input_df, repeats, passage_words))
    corpus.assert_columns_preserved(deduplicated[0])

    counts = brute_force_repeated_word_counts(docs, passage_words, repeats.keep_first)
    expected_counts = corpus.sort_rows(
        (doc_id, count) for (doc_id, _), count in zip(docs, counts)
    )
    assert (
        corpus.sort_rows((r["doc_id"], r["n_passage_words"]) for r in deduplicated)
        == expected_counts
    )
    expected_retained = corpus.sort_rows(
        (doc_id, retained)
        for doc_id, *_, retained in brute_force_suffix_dedup(docs, repeats)
    )
    assert (
        corpus.sort_rows((r["doc_id"], r["kept"]) for r in deduplicated)
        == expected_retained
    )
