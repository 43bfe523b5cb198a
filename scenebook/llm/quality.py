"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scenebook.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    byte_view,
    flatten_list_array,
    to_list_array,
    combine_hashes,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from scenebook.llm.frames import Fields, with_arrow_columns, sanitized_text

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

# Punctuation that ends a sentence or introduces a list. Scripts written without spaces need no trailing whitespace.
SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]*(\s|$)|[。！？؟।]"""
# At least three short entries with separators between them, as in menus and breadcrumb trails.
MENU_PATTERN = r"^\s*([|»›·•>/]\s+)?(\S+(\s+\S+){0,3}\s+[|»›·•>/](\s+|$)){2,}(\S+(\s+\S+){0,3})?\s*$"
# Link and button labels that make up an entire line.
LINK_LABEL_PATTERN = (
    r"(?i)^\W*(home|menu|search|next|previous|(next|previous) (page|post)|read more|click here|back to top"
    r"|skip to (main )?content|log ?(in|out)|sign (in|up|out)|contact us|about us|share this|page \d+ of \d+)\W*$"
)
# Boilerplate phrases from legal notices, consent banners and placeholder text.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|cookie policy|terms of (use|service)|uses? cookies|use of cookies"
    r"|accept (all )?cookies|enable javascript|javascript (is|must be) (disabled|enabled|required)|lorem ipsum"
    r"|subscribe to our newsletter"
)

RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean,
    n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, removed_chars long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Ratios are given as percentages."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_noise_percent: int = 20
    max_notice_words: int = 40
    max_loss_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from each text and flag documents based on how much was removed.

    Words are delimited by ASCII whitespace. A non-blank line is removed if it fails any of these rules:

    - punctuation: it has no sentence terminator, or symbols and doubled `!` or `?` exceed `max_noise_percent` of it;
    - navigation: it is a menu, a breadcrumb trail or a link label;
    - boilerplate: it has at most `max_notice_words` words and contains a boilerplate phrase.

    Adds `clean_text`, the number of lines failing each rule, `removed_chars`, and metrics on the original text:
    `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank duplicates of an earlier line)
    and `n_repeat_words` (words in repeated n-grams). `base_failed` flags texts that are too short or too repetitive.
    `kept` is true if the document passes those checks and loses at most `max_loss_percent` of its `word_chars`.

    A null or empty text has zero counts and an empty `clean_text`, and is not kept. Rows are evaluated independently.
    """
    return with_arrow_columns(
        docs, [sanitized_text()], partial(_assess_chunk, rules=rules), RESULT_SCHEMA
    )


def _assess_chunk(texts: pa.Array, rules: QualityRules) -> Fields:
    words = EncodedWords.split(texts)
    lines, doc_offsets = flatten_list_array(pc.split_pattern(texts, "\n"))
    data, line_offsets = byte_view(lines)
    char_counts = pc.utf8_length(lines).to_numpy() - segment_sums(
        _byte_mask(data, WHITE_SPACE), line_offsets
    )
    symbol_counts = segment_sums(_byte_mask(data, SYMBOLS), line_offsets)
    noise_counts = (
        symbol_counts + 2 * pc.count_substring_regex(lines, "[!?]{2}").to_numpy()
    )
    has_word = char_counts > 0

    fails_punctuation = has_word & (
        ~_regex_mask(lines, SENTENCE_END_PATTERN)
        | (100 * noise_counts > rules.max_noise_percent * char_counts)
    )
    is_navigation = _regex_mask(lines, MENU_PATTERN) | _regex_mask(
        lines, LINK_LABEL_PATTERN
    )
    is_boilerplate = _regex_mask(lines, NOTICE_PATTERN)
    is_boilerplate[is_boilerplate] = (
        EncodedWords.split(lines.filter(is_boilerplate)).counts
        <= rules.max_notice_words
    )
    is_retained = ~(fails_punctuation | is_navigation | is_boilerplate)
    clean_lines = to_list_array(
        lengths_to_offsets(segment_sums(is_retained, doc_offsets)),
        lines.filter(is_retained).cast(pa.string()),
    )

    word_chars = segment_sums(char_counts, doc_offsets)
    removed_chars = segment_sums(char_counts * ~is_retained, doc_offsets)
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": segment_sums(symbol_counts, doc_offsets),
        "n_dup_lines": segment_sums(
            has_word & _duplicate_line_mask(lines, doc_offsets), doc_offsets
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_loss_percent * word_chars),
        "n_punctuation_lines": segment_sums(fails_punctuation, doc_offsets),
        "n_navigation_lines": segment_sums(is_navigation, doc_offsets),
        "n_boilerplate_lines": segment_sums(is_boilerplate, doc_offsets),
        "removed_chars": removed_chars,
        "clean_text": pc.binary_join(clean_lines, "\n"),
    }


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def _regex_mask(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _duplicate_line_mask(lines: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same document."""
    _, first_indices = np.unique(
        segment_ids(doc_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeated_words(words: EncodedWords, width: int) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Candidates are found by hash, then compared exactly."""
    hashes, doc_offsets = words.window_hashes(width)
    doc_indices = segment_ids(doc_offsets)
    hashes = combine_hashes(hashes, doc_indices.astype(np.uint64))
    sorted_hashes = np.sort(hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    is_candidate = (
        pc.is_in(hashes, value_set=repeated_hashes).to_numpy(zero_copy_only=False)
        & (words.counts >= width)[doc_indices]
    )

    word_indices = concat_ranges(words.bounds[:-1], np.diff(doc_offsets))[
        is_candidate, None
    ] + np.arange(width)
    ngram_keys = (
        np.column_stack([doc_indices[is_candidate], words.codes[word_indices]])
        .astype(np.int32)
        .view(f"S{4 * (width + 1)}")
    )
    _, ngram_ids, counts = np.unique(
        ngram_keys.ravel(), return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[word_indices[counts[ngram_ids] > 1]] = True
    return segment_sums(is_covered, words.bounds)
