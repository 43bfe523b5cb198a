"""Extract the main text of web pages by labelling each page's leaf blocks with a conditional random field."""

from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from scenebook.llm.crf import ChainCRF, LabelledSequence
from scenebook.llm.frames import (
    Fields,
    with_arrow_columns,
    map_chunks,
    share,
    sanitized_text,
)
from scenebook.llm.html_blocks import parse_leaf_blocks
from scenebook.llm.html_features import extract_block_features, find_semantic_blocks
from scenebook.llm.html_layouts import generate_pages


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number and size of pages sampled for training. They do not apply to extraction."""

    max_pages: int = 500
    max_page_bytes: int = 1 << 20


def sample_training_pages(
    pages: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Sample distinct pages within `limits`, selected by a hash of their `html`."""
    eligible = pages.filter(octet_length("html") <= limits.max_page_bytes)
    sample_key = pmod(xxhash64("html"), lit(1 << 52))
    sampled = eligible.filter(
        sample_key < 2 * limits.max_pages / max(pages.count(), 1) * (1 << 52)
    )
    return sampled.dropDuplicates(["html"]).orderBy(sample_key).limit(limits.max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive `main_text` from `article` or `main` tags, in place of manual labels. Drop pages that yield none."""

    def extract_semantic_text(html: str) -> str:
        return "\n".join(
            block.text for block in find_semantic_blocks(parse_leaf_blocks(html))
        )

    def label_chunk(htmls: pa.Array) -> Fields:
        return {
            "main_text": [extract_semantic_text(html) for html in htmls.to_pylist()]
        }

    return with_arrow_columns(
        pages, [sanitized_text("html")], label_chunk, "main_text string"
    ).filter(col("main_text") != "")


def train(
    labelled_pages: DataFrame,
    limits: SampleLimits = SampleLimits(),
    with_layouts: bool = True,
) -> ChainCRF:
    """Fit the model on pages with `html` and `main_text` (one block per line), sampled by `sample_training_pages`.

    Pages are parsed on the executors, and only block features and labels are collected. Rows with nulls are dropped.
    `with_layouts` adds built-in pages with common layouts, so even an empty input produces a working model.
    """

    def build_examples(pages: pa.RecordBatch) -> Fields:
        features, labels = zip(
            *map(
                _build_example,
                pages["html"].to_pylist(),
                pages["main_text"].to_pylist(),
            )
        )
        return {"features": features, "labels": labels}

    non_null = labelled_pages.select("html", "main_text").dropna()
    sample = sample_training_pages(
        non_null.select(
            *(sanitized_text(name).alias(name) for name in non_null.columns)
        ),
        limits,
    )
    rows = map_chunks(
        sample,
        "html",
        build_examples,
        "features array<array<string>>, labels array<boolean>",
    ).collect()
    return ChainCRF.fit(
        sorted(rows)
        + [_build_example(*page) for page in (generate_pages() if with_layouts else [])]
    )


def _build_example(html: str, main_text: str) -> LabelledSequence:
    """Return block features and labels. Labels use sequence alignment, as article lines may recur in teasers or ads."""
    blocks = parse_leaf_blocks(html)
    labels = [False] * len(blocks)
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], main_text.split("\n"), autojunk=False
    )
    for start, _, length in alignment.get_matching_blocks():
        labels[start : start + length] = [True] * length
    return extract_block_features(blocks), labels


def main_text(html: str, model: ChainCRF) -> str:
    blocks = parse_leaf_blocks(html)
    return "\n".join(
        block.text
        for block, is_main in zip(blocks, model.decode(extract_block_features(blocks)))
        if is_main
    )


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Add `text`, the main text of the full `html` with one block per line, and `n_chars`, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, comments and hidden content are excluded. Pages that are
    null, empty or have no main text yield an empty string. Malformed markup is parsed on a best-effort basis.
    Each row is processed independently.
    """
    broadcast_model = share(pages.sparkSession, model)

    def extract_chunk(htmls: pa.Array) -> Fields:
        texts = [main_text(html, broadcast_model.value) for html in htmls.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_arrow_columns(
        pages, [sanitized_text("html")], extract_chunk, "text string, n_chars long"
    )
