from collections import defaultdict
from random import Random

import numpy as np
import pytest

from scenebook.llm.cuckoo import CuckooFilter
from scenebook.llm.line_dedup import LineIndex, LineDedupConfig
from tests.llm import corpus
from tests.support import rows, values


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives_after_deletes():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63, size=(2, 100_000)
    )
    cuckoo = CuckooFilter.of(members[:20_000])
    assert cuckoo.insert(members[20_000:58_000])
    cuckoo.delete(members[:30_000])
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(members[30_000:58_000]).all()
    assert cuckoo.contains(members[:30_000]).mean() < 0.001
    assert cuckoo.contains(non_members).mean() < 0.001
    assert not cuckoo.insert(non_members)


def test_keys_with_colliding_fingerprints_are_deleted_individually():
    colliding_keys = np.array([5, 5 + (1 << 30)])
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    cuckoo.delete(colliding_keys[1:])
    with pytest.raises(KeyError):
        cuckoo.delete(colliding_keys[1:])


def reference_line_dedup(docs, rules):
    def normalize(line):
        return corpus.ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(
                float("-inf") if doc_id is None else doc_id
            )

    def clean_document(doc_id, text):
        lines = (text or "").split("\n")
        shared_mask = [
            len(normalize(line)) >= rules.min_chars
            and len(doc_ids_by_line[normalize(line)]) >= rules.min_docs
            for line in lines
        ]
        retained_lines = [
            line
            for line, is_shared in zip(lines, shared_mask)
            if not is_shared or doc_id == max(doc_ids_by_line[normalize(line)])
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return corpus.sort_rows(clean_document(*doc) for doc in docs)


def cleaned(spark, index, docs, **options):
    result_rows = rows(
        index.clean(
            corpus.with_conflicting_columns(corpus.frame(spark, docs), "n_lines"),
            **options,
        )
    )
    corpus.assert_columns_preserved(result_rows[0])
    return corpus.sort_rows(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
        for row in result_rows
    )


def test_min_chars_and_min_docs_thresholds_are_exact_with_edge_case_rows(
    spark, out, any_slices
):
    min_length_line = "É" * 5 + "x" * 35
    short_line = "y" * 39
    rare_line = "z" * 50
    accented_line = "é" * 5 + "x" * 35
    docs = [
        (n, f"{min_length_line}\n {short_line}\t\n{rare_line}\n\n{rare_line}\n")
        for n in range(4)
    ]
    docs += [
        docs[0],
        (None, f"\t{min_length_line.upper()} \r"),
        (2, f"{accented_line}\n{short_line}"),
        (1, f"{min_length_line}\nfew\n" * 30_000),
    ]
    docs += list(enumerate(corpus.EDGE_CASE_TEXTS, 10))
    index = LineIndex(spark, out)
    index.insert(corpus.frame(spark, docs))
    actual = cleaned(spark, index, docs)
    assert actual == reference_line_dedup(docs, LineDedupConfig())
    assert sum(n_dropped for *_, n_dropped in actual) == 30_005


def test_incremental_updates_match_full_rebuild_and_support_time_travel(spark, out):
    rng = Random(1)
    rules = LineDedupConfig(min_chars=5, min_docs=3, n_shards=2)

    def make_batch(doc_ids, n_distinct_lines):
        return [
            (
                doc_id,
                "\n".join(f"line {rng.randrange(n_distinct_lines)}" for _ in range(25)),
            )
            for doc_id in doc_ids
        ]

    first_batch = [*make_batch(range(4), 6), *make_batch([None], 6)]
    second_batch = make_batch(range(10, 40), 200)
    index = LineIndex(spark, out, rules)
    index.insert(corpus.frame(spark, first_batch))
    initial_filters = values(index.filters(), "cells")
    index.insert(corpus.frame(spark, first_batch[:2] + second_batch))
    assert max(map(len, values(index.filters(), "cells"))) > max(
        map(len, initial_filters)
    )
    assert cleaned(spark, index, first_batch + second_batch) == reference_line_dedup(
        first_batch + second_batch, rules
    )

    index = LineIndex(spark, out, rules)
    index.delete(corpus.frame(spark, [(None, ""), (999, ""), *second_batch[15:]]))
    remaining_docs = first_batch[:4] + second_batch[:15]
    assert cleaned(spark, index, remaining_docs) == reference_line_dedup(
        remaining_docs, rules
    )
    assert cleaned(
        spark, index, remaining_docs, max_broadcast_bytes=0
    ) == reference_line_dedup(remaining_docs, rules)
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(cells, "<u2"))
        for cells in values(index.filters(), "cells")
    )
    assert n_fingerprints == index.counts().filter("n_docs >= 3").count()
    assert cleaned(spark, index, first_batch, version=0) == reference_line_dedup(
        first_batch, rules
    )

    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, out)


def test_compacted_index_skips_earlier_versions_and_accepts_updates(spark, out):
    rules = LineDedupConfig(min_chars=5, min_docs=3, n_shards=2)
    docs = [(n, f"in all of them\nin half: {n % 2}") for n in range(7)]
    index = LineIndex(spark, out, rules)
    index.insert(corpus.frame(spark, docs))
    index.delete(corpus.frame(spark, docs[6:]))
    index.compact()
    assert all(
        "/v0000000002/" in file
        for file in index.references().inputFiles() + index.counts().inputFiles()
    )

    index.delete(corpus.frame(spark, docs[5:6]))
    assert cleaned(spark, index, docs[:5]) == reference_line_dedup(docs[:5], rules)
    assert values(index.counts(version=0), "n_docs") == [3, 4, 7]
