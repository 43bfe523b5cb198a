"""SentencePiece encoding (using shared-prefix Viterbi) and decoding.

No piece crosses a word boundary marker, so each distinct marker-prefixed word only needs to be segmented once.
Sorting the words gives a depth-first traversal of their trie. Iterating over them with a stack of Viterbi columns, one
per character, computes each trie node once, regardless of how many words share that prefix.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and are not additive, so a
transition is allowed only between two pieces that BPE would leave adjacent and unmerged. Exactly one path then reaches
each node, and it matches the segmentation produced by applying the merges.
"""

import math
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from scenebook.llm.batches import (
    WordCache,
    EncodedWords,
    to_binary_array,
    byte_view,
    flatten_list_array,
    concat_ranges,
)
from scenebook.llm.frames import Fields, with_arrow_columns, share, sanitized_text

WORD_BOUNDARY_MARKER = "▁"
# The decoded text of an unknown piece, and its score penalty relative to the least likely piece.
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 500_000

# The best path to a trie node: (score, last piece, backpointer to the preceding path).
BestPath = tuple[float, str, "BestPath | None"]
EMPTY_PATH: BestPath = (0.0, "", None)


class Segmenter:
    """Segments normalized words into a model's pieces. `nodes_visited` counts the Viterbi columns computed."""

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError(
                "The model has pieces that reach across the start of a word"
            )
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._longest = max(map(len, self._ids))
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._unknown_id = model.unk_id()
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._by_merges = _is_bpe(model)
        self._pairs: dict[tuple[str, str], bool] = {}
        self.nodes_visited = 0

        self._inseparable = np.ones((256, 256), bool)
        if self._byte_ids[0] != self._unknown_id:
            self._inseparable[:, :128] = False
            for piece in map(str.encode, self._ids):
                self._inseparable[list(piece[:-1]), list(piece[1:])] = True

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word.

        A word starts at a run of boundary markers, or at an ASCII byte that no piece joins to the preceding byte. The
        second rule splits off punctuation, which greatly reduces the number of distinct words.
        """
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_start = np.zeros(len(data), bool)
        is_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start[3:] &= ~is_start[:-3]
        is_start[1:] |= ~self._inseparable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_start

    def segment(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word."""
        order = pc.sort_indices(words)
        columns, prev_word, ids = [EMPTY_PATH], "", []
        for word in words.take(order).to_pylist():
            prefix_length = len(commonprefix([prev_word, word]))
            del columns[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                columns.append(self._best_path(word, end, columns))
            self.nodes_visited += len(word) - prefix_length
            ids.append(self._ids_along(columns[-1]))
            prev_word = word
        return pa.array(ids, pa.list_(pa.int32())).take(np.argsort(order))

    def _best_path(self, word: str, end: int, columns: list[BestPath]) -> BestPath:
        """Return the best segmentation of `word[:end]`, given the best paths for all shorter prefixes."""
        scores, best = self._scores, None
        for start in range(max(0, end - self._longest), end):
            piece = word[start:end]
            if piece in scores or start == end - 1:
                prev_path = columns[start]
                if self._by_merges:
                    if self._can_follow(prev_path[1], piece):
                        return 0.0, piece, prev_path
                    continue
                score = prev_path[0] + scores.get(piece, self._unknown_score)
                if best is None or score > best[0]:
                    best = score, piece, prev_path
        return best

    def _can_follow(self, left: str, right: str) -> bool:
        if (is_allowed := self._pairs.get((left, right))) is None:
            if len(self._pairs) >= MAX_CACHED_PAIRS:
                self._pairs.clear()
            is_allowed = self._pairs[left, right] = self._merged(left + right) == (
                [left, right] if left else [right]
            )
        return is_allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE: merge the best-ranked adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return pieces

    def _ids_along(self, path: BestPath) -> list[int]:
        """Backtrack through `path` and return its token ids.

        Unknown characters use byte fallback. In a model without it, consecutive unknowns collapse into one unknown id.
        """
        ids = []
        while path is not EMPTY_PATH:
            _, piece, path = path
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids[0] != self._unknown_id:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect BPE by probing n-best encoding, which is unigram-only. The library does not expose the model type."""
    try:
        return not model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


class SentencePieceCodec:
    """Codec for a model file. When broadcast, each Python worker loads the model once and keeps its own word cache."""

    def __init__(self, model_path: str):
        self._file = Path(model_path).read_bytes()
        self._cache = WordCache()

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        """The library's processor, used for vocabulary lookup and normalization but not for segmentation."""
        return SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """The decoded bytes of each id, followed by each id's start-of-text variant without the dummy prefix."""
        model = self._model
        dummy_prefix = (
            WORD_BOUNDARY_MARKER
            if model.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else ""
        )

        def decode_token(i: int, prefix: str) -> bytes:
            if model.is_byte(i):
                return bytes.fromhex(model.id_to_piece(i)[3:5])
            piece = (
                UNKNOWN_TEXT
                if model.is_unknown(i)
                else "" if model.is_control(i) else model.id_to_piece(i)
            )
            return (
                piece.removeprefix(prefix).replace(WORD_BOUNDARY_MARKER, " ").encode()
            )

        return pa.array(
            [
                decode_token(i, prefix)
                for prefix in ("", dummy_prefix)
                for i in range(len(model))
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        return self._cache.encode(
            EncodedWords.cut(normalized, self.segmenter.word_starts),
            self.segmenter.segment,
        )

    def decode(self, sequences: pa.Array) -> pa.BinaryArray:
        tokens, offsets = flatten_list_array(sequences)
        ids = tokens.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._model)), ids, self._model.unk_id())
        # A text starts at its first visible piece. If the model trims whitespace, a lone boundary marker is not one.
        regular_lengths, initial_lengths = np.split(
            pc.binary_length(self._surfaces).to_numpy(), 2
        )
        visible = np.append(
            np.flatnonzero(
                (regular_lengths if self._model.normalize(" ") else initial_lengths)[
                    ids
                ]
            ),
            len(ids),
        )
        prefix_ends = np.minimum(
            visible[np.searchsorted(visible, offsets[:-1])] + 1, offsets[1:]
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(self._model)
        data, token_offsets = byte_view(self._surfaces.take(ids))
        return to_binary_array(data, token_offsets[offsets])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each text, adding `ids`, `n_tokens` and `lossless` (whether the ids decode back to the text).

    The ids match the SentencePiece library's output, without BOS or EOS tokens. Null or empty text yields no ids.
    Encoding is lossy if normalization changes the text, the model cannot represent a character, or the text contains
    the word boundary marker U+2581.
    """
    codec = share(docs.sparkSession, SentencePieceCodec(model_path))

    def encode_chunk(texts: pa.Array) -> Fields:
        ids = codec.value.encode(texts)
        lossless = pc.equal(codec.value.decode(ids), texts.cast(pa.binary()))
        return {"ids": ids, "n_tokens": pc.list_value_length(ids), "lossless": lossless}

    return with_arrow_columns(
        docs,
        [sanitized_text()],
        encode_chunk,
        "ids array<int>, n_tokens long, lossless boolean",
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column.

    A null or empty array decodes to an empty string, and control ids produce no output. Null and out-of-vocabulary ids
    are treated as unknown. Invalid UTF-8 is replaced with U+FFFD.
    """
    codec = share(df.sparkSession, SentencePieceCodec(model_path))

    @arrow_udf("binary")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                codec.value.decode(sequences[i : i + 512])
                for i in range(0, len(sequences), 512)
            ]
        )

    return df.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))
