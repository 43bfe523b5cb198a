"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous stage. All stages except the last preserve the input columns and
update `n_chars` when the text changes. The first stage drops null and empty texts. Empty input produces empty output.
"""

import hashlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from scenebook.llm import decontamination, jaccard, quality, queries, sentence_pieces
from scenebook.llm.frames import word_count
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.scratch import short_lived_results
from scenebook.sources.arrivals import fingerprint
from scenebook.sources.tables import table_path


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct column so that operator output cannot overwrite the original columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    row = col("row").withField("text", text)
    if "n_chars" in packed.schema["row"].dataType.names:
        is_unchanged = text.eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length(text))
        )
    return packed.select(row.alias("row")).select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return _unpack_with_text(
        quality.assess_quality(_pack_rows(docs)).filter("kept"), col("clean_text")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each such line in only one document.

    Also drop documents left with too few words or less than half of their text. These were mostly duplicate content,
    and the remainder would no longer be detected as a duplicate. Documents with no lines removed are always kept.
    """
    text = col("text")
    has_enough_text = (2 * length(text) >= length("row.text")) & (
        word_count(text) >= quality.QualityRules.min_words
    )
    return _unpack_with_text(
        queries.remove_shared_lines(_pack_rows(docs)).filter(
            (col("n_dropped") == 0) | has_enough_text
        ),
        text,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark passage."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding `ids`, `n_tokens` and a `lossless` round-trip flag."""
    return sentence_pieces.encode(
        docs, queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def _extra_input_fingerprint(spark: SparkSession, sf_dir: str, stage: str) -> bytes:
    """Return a fingerprint of the stage's inputs other than the documents."""
    if stage == "decontamination":
        return fingerprint(spark, table_path(sf_dir, "benchmark")).encode()
    return (
        Path(
            queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
        ).read_bytes()
        if stage == "sentencepiece"
        else b""
    )


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet for the next.

    Output is published atomically to `<stage>/<digest of all inputs so far>`. A rerun with the same `out_dir` therefore
    reuses a stage's output if and only if no input file of that stage or an earlier one has changed. Intermediate
    tables are cleaned up when their stage finishes.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    input_hash = hashlib.sha256(
        fingerprint(spark, table_path(sf_dir, "documents")).encode()
    )
    for name, stage in STAGES:
        input_hash.update(name.encode() + _extra_input_fingerprint(spark, sf_dir, name))
        stage_folder = output_folder / name
        version = input_hash.hexdigest()
        if not stage_folder.has(version):
            with short_lived_results(spark):
                stage_folder.publish(version, stage(spark, docs, sf_dir))
        docs = stage_folder.read(version)
    return docs
