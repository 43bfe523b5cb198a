import re
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, format_string

from scenebook.llm import decontamination
from scenebook.sinks.scratch import Scratch
from tests.llm import corpus
from tests.support import rows, collect_scan_metrics, values, written_plans

ITEM_COLUMNS = ("item_id", "text")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def find_phrase_starts(phrase, tokens, slop):
    def is_within_slop(word, pos):
        return word in tokens[max(pos - slop, 0) : pos + slop + 1]

    candidate_starts = (pos for pos, word in enumerate(tokens) if word == phrase[0])
    return [
        start
        for start in candidate_starts
        if all(
            is_within_slop(word, start + offset) for offset, word in enumerate(phrase)
        )
    ]


def reference_overlap(text, items):
    doc_tokens = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        for window in (
            item_tokens[pos : pos + 10]
            for pos in range(max(len(item_tokens) - 9, bool(item_tokens)))
        ):
            for start in find_phrase_starts(window, doc_tokens, slop=0):
                matched_positions |= set(range(start, start + len(window)))
                item_ids.add(item_id)
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        bool(matched_positions),
    )


def make_contaminated_corpus():
    rng = Random(1)
    passages = [corpus.words(rng, length, 12) for length in (3, 9, 10, 11, 25, 40)]
    items = [(i * 7, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[4],
        (100, items[5][1].upper()),
        (None, "no id here"),
        (101, None),
        (102, "?!"),
        (103, "école"),
    ]
    items += [(104, "la " * 12), (105, "never seen anywhere")]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "No-ID: here!",
        "la " * 30,
        "la " * 9,
        "ÉCOLE",
        " ".join(passages[2][:9]),
    ]
    for _ in range(80):
        passage = rng.choice(passages)
        excerpt = corpus.apply_random_edits(
            rng, passage[rng.randrange(3) :], rng.randrange(2), 12
        )
        filler = corpus.words(rng, rng.randrange(30), 12)
        texts.append(
            rng.choice([" ", ", ", "_\n"])
            .join(filler + excerpt + filler[: rng.randrange(3)])
            .title()
        )
    texts.append(corpus.prose(2, 100_000) + items[5][1])
    docs = list(enumerate(texts))
    return [*docs, docs[20], (20, "la " * 10), (None, items[2][1])], items


@pytest.mark.parametrize("broadcast_rows", [100_000, 0], ids=["broadcast", "salted"])
def test_contamination_matches_sliding_window_reference(
    spark, small_slices, broadcast_rows
):
    docs, items = make_contaminated_corpus()
    docs_df = corpus.with_conflicting_columns(
        corpus.frame(spark, docs), "n_hit", "phrase"
    )
    with patch.object(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows):
        result_rows = rows(
            decontamination.with_contamination(
                docs_df, corpus.frame(spark, items, ITEM_COLUMNS)
            )
        )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            row["contaminated"],
        )
        for row in result_rows
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(
        (doc_id, *reference_overlap(text, items)) for doc_id, text in docs
    )
    corpus.assert_columns_preserved(result_rows[0])


def test_stored_index_supports_phrase_and_proximity_search(spark, out):
    rng = Random(2)
    texts = [corpus.words(rng, 80, 8) for _ in range(20)]
    phrases = {
        tuple(corpus.words(rng, length, 8))
        for length in (1, 2, 3, 4, 5)
        for _ in range(4)
    }
    docs_df = corpus.frame(spark, enumerate(map(" ".join, texts)))
    index = decontamination.write_index(docs_df, out)
    phrases_df = spark.createDataFrame(
        [(list(phrase),) for phrase in phrases], "phrase array<string>"
    )
    for slop in (0, 2):
        expected = [
            (n, list(p), start)
            for n, text in enumerate(texts)
            for p in phrases
            for start in find_phrase_starts(p, text, slop)
        ]
        matches_df = decontamination.find_phrases(docs_df, phrases_df, slop, index)
        assert values(matches_df, "doc.doc_id", "phrase", "start") == sorted(expected)


def test_empty_benchmark_keeps_all_rows_and_uses_no_python_udfs(spark):
    with written_plans() as plans:
        clean_df = decontamination.decontaminate(
            corpus.frame(spark, [(1, "a"), (1, "a")]),
            corpus.frame(spark, [], ITEM_COLUMNS),
        )
    assert values(clean_df, "doc_id", "text") == [(1, "a"), (1, "a")]
    assert plans and not re.search("Python|InArrow|Pandas", "".join(plans))


def test_stored_index_search_skips_posting_lists_of_common_words(spark, out):
    n_docs = 2000
    common_text = " ".join(f"w{i % 20}" for i in range(1000))
    text = format_string(f"{common_text} rare%d odd%d", "id", "id")
    docs_df = spark.range(n_docs, numPartitions=2).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    decontamination.write_index(docs_df, out)
    phrases_df = spark.createDataFrame(
        [(["w19", "rare7", "odd7"],)], "phrase array<string>"
    )

    scans, original_stage = [], Scratch.stage

    def measure_and_stage(scratch, df):
        scans.extend(collect_scan_metrics(df, "/postings"))
        return original_stage(scratch, df)

    with patch.object(Scratch, "stage", measure_and_stage):
        matches_df = decontamination.find_phrases(
            docs_df, phrases_df, index=decontamination.read_index(spark, out)
        )
    assert values(matches_df, "doc.doc_id", "start") == [(7, 999)]
    [scan] = scans
    assert 0 < scan.rows <= n_docs * 1000 / 20
