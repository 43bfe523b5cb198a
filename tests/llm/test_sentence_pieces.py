import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from sentencepiece import SentencePieceProcessor

from scenebook.llm import sentence_pieces
from scenebook.llm.batches import WordCache, EncodedWords
from scenebook.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm import corpus
from tests.support import rows, values

FRAGMENTS = [
    *"  \n\t\r.,;)=aabbcé日🙂▁1",
    " " * 9,
    "the",
    "tion",
    "ing",
    "....",
    "====",
    "<s>",
    "<0x41>",
]


def build_unigram_model() -> bytes:
    """Serialize a unigram model with synthetic pieces and scores, no byte fallback, and repeated spaces collapsed."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = Random(1)
    piece_texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    for text in sorted(piece_texts | set("▁abc")):
        pieces.append(
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", -rng.randrange(64, 640) / 64)
        )
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def codecs(request, tmp_path_factory):
    path = Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    if request.param == "unigram":
        path = tmp_path_factory.mktemp("model") / "unigram.model"
        path.write_bytes(build_unigram_model())
    return sentence_pieces.SentencePieceCodec(str(path)), SentencePieceProcessor(
        model_file=str(path)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS)).map("".join)
        | some.text("abc ")
        | some.text(),
        max_size=6,
    )
)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, processor = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == [
        processor.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_segmenter_visits_each_trie_node_once(codecs):
    segmenter = sentence_pieces.Segmenter(codecs[1])
    words = ["▁abca", "▁b", "▁ab", "▁abcb", "▁abc", "▁ba"]
    segmenter.segment(pa.array(words))
    assert segmenter.nodes_visited == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_full_word_cache_still_encodes_new_words():
    cache = WordCache(capacity_bytes=20)
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    for text, expected_ids in [
        ("a bb a", [1, 2, 1]),
        ("bb ccc", [2, 3]),
        ("ccc a", [3, 1]),
    ]:
        assert cache.encode(
            EncodedWords.split(pa.array([text])), encode_as_lengths
        ).to_pylist() == [expected_ids]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_edge_case_rows_round_trip(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(1, 100_000),
        "unbroken" * 10_000,
        " " * 1000,
        "a▁mark",
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.frame(spark, [(None, text) for text in texts]), "ids"
    )
    encoded_df = sentence_pieces.encode(docs_df, path)
    processor = SentencePieceProcessor(model_file=path)
    result_rows = rows(
        sentence_pieces.decode(encoded_df.withColumnRenamed("text", "original"), path)
    )
    assert len(result_rows) == len(texts)
    for row in result_rows:
        original = row["original"] or ""
        assert (row["ids"], row["n_tokens"]) == (
            processor.encode(original),
            len(row["ids"]),
        )
        assert (row["text"], row["lossless"]) == (
            original.replace("▁", " "),
            "▁" not in original,
        )
    corpus.assert_columns_preserved(result_rows[0])


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    word_id, invalid_byte_id = SentencePieceProcessor(model_file=path).piece_to_id(
        ["▁word", "<0xFF>"]
    )
    sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, 99_999],
        [invalid_byte_id],
    ]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(enumerate(sequences), "n int, ids array<int>"), path
    )
    assert [text for _, text in values(decoded_df, "n", "text")] == [
        "",
        "",
        "word word",
        "word ⁇  ⁇ ",
        "�",
    ]
