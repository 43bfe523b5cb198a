from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from scenebook.llm import token_records
from scenebook.llm.queries import BYTE_TOKENIZER_FILE, resolve_tokenizer_path
from scenebook.session import with_options
from tests.llm import corpus
from tests.support import rows

FRAGMENTS = [
    *"  \n\n\t\r.,.'aZé×ж1[`  \x85日🙂",
    "'s",
    "'ll",
    " the",
    "word",
    "<|endoftext|>",
    "é",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_path = resolve_tokenizer_path(request.param)
    return token_records.TextEncoder(tokenizer_path), Tokenizer.from_file(
        tokenizer_path
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS)).map("".join) | some.text(), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_detects_bit_flips_and_truncated_records():
    record = token_records.frame(b"payload")
    assert list(
        map(bytes, token_records.iter_payloads(record + token_records.frame(b"")))
    ) == [b"payload", b""]
    for pos in range(len(record)):
        # These records are corrupted on purpose.
        for corrupted in (
            record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :],
            record[: pos or -1],
        ):
            with pytest.raises(token_records.CorruptRecordError):
                list(token_records.iter_payloads(corrupted))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_records_round_trip_in_sequential_and_shuffled_order(spark, out, end_id):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(0, 100_000),
        *map(corpus.prose, range(60)),
    ]
    docs = [(None, "no id"), *enumerate(texts, -5), (900, "twice"), (900, "twice")]
    with with_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = corpus.with_conflicting_columns(
            corpus.frame(spark, reversed(docs)), "start", "ids"
        )
        token_records.write_records(docs_df, out, tokenizer_path, end_id)
    assert len(list(Path(out).glob("records/*.rec"))) > 1

    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in docs
    ]
    start_offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        {"doc_id": doc[0], "start": start, "ids": ids}
        for doc, start, ids in zip(docs, start_offsets, ids_per_doc)
    ]
    assert rows(token_records.read_records(spark, out)) == expected

    index = token_records.read_index(spark, out)
    shuffled_rows, same_seed_rows, other_seed_rows = (
        rows(
            token_records.read_records(
                spark, out, token_records.shuffle_index(index, seed)
            )
        )
        for seed in (1, 1, 2)
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows
    assert (
        shuffled_rows != sorted(shuffled_rows, key=lambda row: row["start"]) == expected
    )

    with pytest.raises(FileExistsError):
        token_records.write_records(docs_df, out, tokenizer_path, end_id)


def test_read_fails_on_truncated_file_but_ignores_orphan_file(spark, out):
    token_records.write_records(
        corpus.frame(spark, [(1, "some text")]),
        out,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    [file] = Path(out).glob("records/*.rec")
    # Both files are truncated on purpose; the first simulates an orphan file from a lost executor.
    file.with_name("part-00000-lost.rec").write_bytes(file.read_bytes()[:9])
    assert len(rows(token_records.read_records(spark, out))) == 1
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecordError"):
        token_records.read_records(spark, out).collect()
