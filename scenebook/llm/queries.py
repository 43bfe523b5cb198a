"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains the tables in `SCHEMAS` as `<name>.parquet`. Jobs whose operator rewrites text report digests of
the output, so that two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
)

from scenebook.llm import (
    decontamination,
    html_extraction,
    jaccard,
    language,
    line_dedup,
    mixing,
    prefix_trie,
    quality,
    sentence_pieces,
    sharding,
    suffix_dedup,
    token_records,
    whitening,
)
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.scratch import Scratch, new_result_folder
from scenebook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 16
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard.components(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(
    spark: SparkSession,
    data_dir: str,
    bounds: html_extraction.SampleLimits = html_extraction.SampleLimits(),
) -> DataFrame:
    """Extract each page's main text with a model trained on a sample of pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    with Scratch(spark) as scratch:
        labelled = html_extraction.label_by_markup(
            html_extraction.sample_training_pages(pages.select("html"), bounds)
        )
        model = html_extraction.train(scratch.stage(labelled), bounds)
    return html_extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it passes the filters, and what the line-level rules remove."""
    return quality.assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document.

    A fifth of the documents are `held_out` of training for evaluation. If `doc_id` is null, `held_out` is null and the
    document is also excluded from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = language.identify_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, maps_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position within it.

    Pass the `maps_dir` of a previous run to minimize data movement. `law` names the balancing strategy: shards are
    roughly equal in bytes. `grown_shard` is null because a row's assignment after adding a shard depends on all other
    rows.
    """
    docs = read_table(spark, data_dir, "documents")
    return sharding.shard(
        docs, resolve_output_folder(spark, maps_dir).path, N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each repeated 400-byte substring and report what remains of each document.

    `n_passage_words` counts the words in repeated passages of over 50 words, including passages too short to remove.
    """
    docs = read_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_substrings(
        docs, suffix_dedup.SubstringDedupConfig(keep_first=False), PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (col("n_removed") > 0).alias("has_repeats"),
        col("kept_text").alias("text"),
        "n_passage_words",
    )


def token_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token id records, then read the files back and summarize each record."""
    output_path = resolve_output_folder(spark, out_dir).path
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    token_records.write_records(
        read_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    return token_records.read_records(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def remove_shared_lines(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Insert `docs` into the line index at `index_dir`, or a new index, and deduplicate their lines against it."""
    index = line_dedup.LineIndex(
        docs.sparkSession, index_dir or new_result_folder(docs.sparkSession)
    )
    index.insert(docs)
    return index.clean(docs)


def shared_lines(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Drop lines shared by many documents and report each document's line counts and remaining text digest."""
    return remove_shared_lines(
        read_table(spark, data_dir, "documents"), index_dir
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return sentence_pieces.encode(docs, model_path).select(
        "doc_id", "n_tokens", "ids", "lossless"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, max_components: int = 32
) -> DataFrame:
    """Project embeddings onto their top principal components, scaled to unit variance. Invalid vectors yield null."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors, max_components)).select(
        "vec_id", "whitened"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    recipe: mixing.MixConfig = mixing.MixConfig(),
) -> DataFrame:
    """Report how many words each document contributes to a mix, cycling `weights` over the sources sorted by name.

    If `out_dir` is given, the mixed dataset is also written there, one directory per shard.
    """
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, weights), recipe)
    if out_dir:
        mix.write_shards(docs, out_dir)
    return mix.usage().select("doc_id", "size", "source_size", "target", "taken")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct conversation prefixes and how many words caching each one would save."""
    return prefix_trie.build_trie(
        prefix_trie.steps(read_table(spark, data_dir, "conversations"))
    ).report()


JOBS = (
    page_texts,
    document_languages,
    quality_verdicts,
    shared_lines,
    repeated_passages,
    near_duplicate_groups,
    benchmark_overlap,
    piece_ids,
    token_dataset,
    balanced_shards,
    source_mix,
    whitened_embeddings,
    conversation_prefixes,
)
