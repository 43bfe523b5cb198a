"""Tests for the corpus jobs on sample and empty tables."""

import hashlib
import struct
import zlib
from itertools import accumulate

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scenebook.llm import queries, statements
from scenebook.llm.suffix_dedup import SubstringDedupConfig
from tests.llm import corpus
from tests.llm.test_suffix_dedup import (
    brute_force_repeated_word_counts,
    brute_force_suffix_dedup,
)
from tests.support import assert_same_rows, physical_plan, values, written_plans

SQL_BY_QUERY = {
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.shared_lines: statements.SHARED_LINES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, test_data, job):
    data_dir = test_data / "sf0.01"
    with duckdb.connect() as connection:
        for name in queries.SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(SQL_BY_QUERY[job]).to_arrow_table().to_pylist()
    with written_plans() as plans:
        result_df = job(spark, str(data_dir))
    assert_same_rows(result_df, expected)
    assert not [
        plan
        for plan in (*plans, physical_plan(result_df))
        if "CartesianProduct" in plan or "NestedLoop" in plan
    ]


SHARED_PASSAGE = corpus.prose(0, 100)
TEXTS_WITH_SHARED_PASSAGE = [
    f"{corpus.prose(n)} {SHARED_PASSAGE} é {n} {SHARED_PASSAGE * (n % 2)}"
    for n in range(40)
]
DOCS = list(enumerate(corpus.EDGE_CASE_TEXTS + TEXTS_WITH_SHARED_PASSAGE))


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    corpus.frame(spark, DOCS).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_repeated_passages_match_brute_force(spark, small_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            bool(spans),
            retained_bytes.decode(),
        )
        for doc_id, n_bytes, n_removed, spans, retained_bytes in sorted(
            brute_force_suffix_dedup(DOCS, SubstringDedupConfig(keep_first=False))
        )
    ]
    expected = [
        (*row, count)
        for row, count in zip(
            expected, brute_force_repeated_word_counts(DOCS, 51, keep_first=False)
        )
    ]
    result_df = queries.repeated_passages(spark, small_tables)
    assert values(result_df, *result_df.columns) == expected


def test_shared_passages_of_over_50_words_are_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_threshold = corpus.prose(1, 51)
    at_threshold = corpus.prose(2, 50)
    long_passage = corpus.prose(3, 100)
    texts = [
        f"<{n} {passage} {n}>"
        for n, passage in enumerate(
            [
                over_threshold,
                over_threshold,
                at_threshold,
                at_threshold,
                long_passage,
                long_passage,
            ]
        )
    ]
    texts += [over_threshold.replace(" ", "\n"), corpus.prose(4, 100)]
    corpus.frame(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_passages(spark, str(tmp_path))
    expected = [
        (0, 51),
        (0, 51),
        (0, 0),
        (0, 0),
        (len(long_passage) + 2, 100),
        (len(long_passage) + 2, 100),
        (0, 51),
        (0, 0),
    ]
    assert [
        row[1:] for row in values(result_df, "doc_id", "n_removed", "n_passage_words")
    ] == expected


def test_token_dataset_matches_reference_tokenizer(spark, small_tables):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in DOCS
    ]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, (ids, start) in enumerate(zip(encoded, start_offsets))
    ]
    assert (
        values(
            queries.token_dataset(spark, small_tables),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_piece_ids_match_sentencepiece(spark, small_tables):
    processor = SentencePieceProcessor(
        queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in DOCS]
    assert values(queries.piece_ids(spark, small_tables), "doc_id", "ids") == expected


def test_balanced_shards_match_greedy_slot_assignment(spark, small_tables):
    result_df = queries.balanced_shards(spark, small_tables)
    size_and_crc_by_id = {
        doc_id: (len(data) + 1, zlib.crc32(data))
        for doc_id, text in DOCS
        for data in [(text or "").encode()]
    }
    doc_ids_by_slot = {}
    for virtual_slot, doc_id in values(result_df, "virtual_slot", "doc_id"):
        doc_ids_by_slot.setdefault(virtual_slot, []).append(doc_id)

    def sum_slot_sizes(*slots):
        return sum(
            size_and_crc_by_id[doc_id][0]
            for slot in slots
            for doc_id in doc_ids_by_slot[slot]
        )

    shards = [[] for _ in range(16)]
    for slot in sorted(doc_ids_by_slot, key=sum_slot_sizes, reverse=True):
        min(shards, key=lambda slots: sum_slot_sizes(*slots)).append(slot)
    expected = [
        (doc_id, *size_and_crc_by_id[doc_id], "bytes", shard, position, None)
        for shard, slots in enumerate(shards)
        for position, doc_id in enumerate(
            doc_id for slot in sorted(slots) for doc_id in doc_ids_by_slot[slot]
        )
    ]
    assert values(result_df, *result_df.columns[:-1]) == sorted(expected)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in queries.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", queries.JOBS)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
