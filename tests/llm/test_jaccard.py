import re
from itertools import combinations
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from scenebook.llm import jaccard
from scenebook.llm.jaccard import SimilarityConfig
from scenebook.llm.shingles import _distinct_shingles, build_shingle_sets
from scenebook.sinks.scratch import Scratch
from tests.llm import corpus
from tests.support import rows, values


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", corpus.ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(docs, config):
    sets = {doc_id: shingles(text, config.shingle_words) for doc_id, text in docs}
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= config.min_percent * pair[3]
    ]


def brute_force_components(docs, config):
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for a, b, *_ in brute_force_similar_pairs(docs, config):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
            if low < high
            else labels
        )
    return sorted(
        (doc_id, len(shingles(text, config.shingle_words)), labels[doc_id])
        for doc_id, text in docs
    )


def make_near_duplicate_clusters(seed):
    """Generate star- and chain-shaped clusters of near-duplicate documents of varying lengths.

    Many pairs are close to the similarity threshold, and some documents consist mostly of one shared passage.
    """
    rng, texts = Random(seed), []
    for length in (1, 3, 5, 6, 8, 9, 12, 20, 40, 90, 90, 300):
        cluster = [corpus.words(rng, length, 30)]
        for _ in range(40 if length == 90 else 12):
            parent = rng.choice([cluster[0], cluster[-1], rng.choice(cluster)])
            cluster.append(
                corpus.apply_random_edits(
                    rng, parent, rng.randrange(2 + length // 25), 30
                )
            )
        texts += cluster
    passage = corpus.words(rng, 60)
    texts += [passage + corpus.words(rng, rng.randrange(6, 20)) for _ in range(40)]
    texts = (
        [" ".join(text) for text in texts]
        + corpus.EDGE_CASE_TEXTS * 2
        + ["ONE", "école ÉCOLE école İ ß ẞ Σ"]
    )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(boundary=0, block_tokens=1500),
        SimilarityConfig(boundary=1000),
        SimilarityConfig(shingle_words=1, min_percent=50, boundary=5),
    ],
    ids=["by cost", "all heavy in small tiles", "all light", "single words"],
)
def test_components_match_brute_force(spark, similarity):
    docs = make_near_duplicate_clusters(seed=1)
    components_df = jaccard.components(corpus.frame(spark, docs), similarity)
    assert values(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(docs, similarity)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(boundary=36, block_tokens=3000),
        SimilarityConfig(2, 60, boundary=8),
    ],
)
def test_finds_all_pairs_across_size_threshold_and_salted_posting_lists(
    spark, small_slices, similarity
):
    id_by_text = {
        corpus_text or "": doc_id
        for doc_id, corpus_text in sorted(
            make_near_duplicate_clusters(seed=2), reverse=True
        )
    }
    docs = [(doc_id, text) for text, doc_id in id_by_text.items()]
    pairs_df = jaccard.find_similar_pairs(corpus.frame(spark, docs), similarity)
    assert values(
        pairs_df, "doc_id", "other_id", "n_shared", "n_union"
    ) == brute_force_similar_pairs(docs, similarity)


def test_size_threshold_increases_only_when_pairs_cost_less_than_long_posting_lists(
    spark,
):
    def compute_threshold(texts):
        with Scratch(spark) as scratch:
            sets = build_shingle_sets(
                corpus.frame(spark, enumerate(map(" ".join, texts))), 1, 75, scratch
            )
            return jaccard.choose_size_threshold(
                sets, SimilarityConfig(shingle_words=1)
            )

    rng = Random(3)
    long_pairs = [
        text + [suffix]
        for text in (corpus.words(rng, 100) for _ in range(20))
        for suffix in "ab"
    ]
    assert compute_threshold(long_pairs) == 0
    assert (
        3
        <= compute_threshold(
            long_pairs + [corpus.words(rng, 3, 12) for _ in range(500)]
        )
        < 50
    )


EDGE_CASE_ROWS = [
    *[(7, corpus.prose(1))] * 2,
    (None, corpus.prose(1) + " more"),
    (7, corpus.prose(2)),
    (7, corpus.prose(2) + " more"),
    (None, corpus.prose(3)),
    (1, None),
    (1, None),
    (2, ""),
    (4, corpus.prose(4, 200_000)),
    (3, corpus.prose(4, 190_000)),
    (9, "a b c d e f g"),
    (8, "A B C D E F G H"),
]


def test_components_handle_null_and_duplicate_ids_long_texts_and_exact_threshold(spark):
    result_rows = rows(
        jaccard.components(
            corpus.with_conflicting_columns(
                corpus.frame(spark, EDGE_CASE_ROWS), "component_id"
            )
        )
    )
    expected = [
        (*doc, component)
        for doc, component in zip(
            EDGE_CASE_ROWS, [7, 7, 7, 7, 7, None, 1, 1, 2, 3, 3, 8, 8]
        )
    ]
    actual = [(row["doc_id"], row["text"], row["component_id"]) for row in result_rows]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)
    corpus.assert_columns_preserved(result_rows[0])


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs_df = corpus.with_conflicting_columns(corpus.frame(spark, EDGE_CASE_ROWS))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 2, 3, 7, 7, 8]


def test_cluster_with_cumulative_edits_is_contracted_before_tiling(spark):
    rng = Random(4)
    cluster = [corpus.words(rng, 100)]
    for _ in range(799):
        cluster.append(corpus.apply_random_edits(rng, rng.choice(cluster), 2, 1000))
    docs = list(enumerate(map(" ".join, cluster)))
    config = SimilarityConfig(block_tokens=1500)
    instances = []

    class ConstructorSpy(jaccard._Camps):
        def __init__(self, *args):
            super().__init__(*args)
            instances.append(self)

    with patch.object(jaccard, "_Camps", ConstructorSpy):
        components_df = jaccard.components(corpus.frame(spark, docs), config)
    assert values(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(docs, config)
    replica_counts = [instance.n_copies for instance in instances]
    assert (
        replica_counts[0] > 10 * len(docs)
        and replica_counts[-1] < replica_counts[0] / 5
    )


def test_shingle_sets_are_independent_of_hash_batch_size():
    texts = pa.array([text or "" for _, text in make_near_duplicate_clusters(seed=3)])
    expected = [array.tolist() for array in _distinct_shingles(texts, 5)]
    with patch("scenebook.llm.shingles.HASHED_TOGETHER", 100):
        assert [array.tolist() for array in _distinct_shingles(texts, 5)] == expected
