"""Detect benchmark text in a corpus with a positional inverted index, using only built-in Spark functions.

Each phrase is looked up by its rarest words, chosen from a term frequency table. Their posting lists are shifted by
the words' offsets in the phrase and intersected, and the few remaining candidates are verified against the document
text. The scan therefore skips the long posting lists of common words, and the index can identify terms and documents
by hash without collisions causing false matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from scenebook.functions.columns import bind_once
from scenebook.llm.frames import (
    ascii_lower,
    join_as_struct,
    document_key,
    sanitized_text,
)
from scenebook.operators.skew import salted_lookup_join
from scenebook.sinks.scratch import (
    Scratch,
    get_result_scratch,
    stage_result,
    write_table,
)

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
INTERSECTED_LISTS = 2
MAX_BROADCAST_ROWS = 100_000

# Scan planning groups the 32-bit terms into 2 ** CELL_BITS buckets. The filter excludes the largest unneeded ranges.
CELL_BITS = 13
MAX_SLOP = 48


def words() -> Column:
    """Tokenize `text` into runs of ASCII alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    return array_remove(split(ascii_lower(sanitized_text()), SEPARATORS), "")


def _doc_hash() -> Column:
    return xxhash64(document_key()).alias("doc_hash")


def postings(docs: DataFrame) -> DataFrame:
    """Return one row of `term`, `doc_hash` and `position` for each word in each document.

    The index is partitioned by document and sorted by term within each partition. Building it needs no shuffle, and
    the posting list of a very common word is distributed like the corpus itself.
    """
    exploded = docs.select(_doc_hash(), "text").select(
        "doc_hash", posexplode(words()).alias("position", "word")
    )
    return exploded.select(
        F.hash("word").alias("term"), "doc_hash", "position"
    ).sortWithinPartitions("term")


@dataclass(frozen=True)
class InvertedIndex:
    """The stored `postings` of a set of documents, with the `count` of each `term`."""

    postings: DataFrame
    counts: DataFrame

    def around(self, terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for `terms`. The scan skips data pages in the largest gaps between them."""
        shift = 32 - CELL_BITS
        flagged = self.counts.withColumn("wanted", lit(False)).union(
            terms.select("term", lit(0), lit(True))
        )
        by_bucket = flagged.groupBy(shiftright("term", shift).alias("number"))
        buckets = sorted(
            by_bucket.agg(
                F.sum("count").alias("size"), F.max("wanted").alias("wanted")
            ).collect()
        )
        gaps = [
            list(run)
            for is_needed, run in groupby(buckets, lambda bucket: bucket.wanted)
            if not is_needed
        ]
        predicates = (
            f"(term < {gap[0].number << shift} OR term > {(gap[-1].number + 1 << shift) - 1})"
            for gap in nlargest(
                MAX_SLOP, gaps, key=lambda gap: sum(bucket.size for bucket in gap)
            )
        )
        return self.postings.filter(" AND ".join(predicates) or "true")


def _term_counts(postings_df: DataFrame) -> DataFrame:
    return postings_df.groupBy("term").count()


def write_index(docs: DataFrame, path: str) -> InvertedIndex:
    """Write the index to a new directory. Pass the result as `index` to reuse it across searches of `docs`."""
    postings_df = write_table(postings(docs), f"{path}/postings")
    return InvertedIndex(
        postings_df, write_table(_term_counts(postings_df), f"{path}/counts")
    )


def read_index(spark: SparkSession, path: str) -> InvertedIndex:
    return InvertedIndex(
        spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/counts")
    )


def build_word_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return `item_id` and `phrase` per sliding window of `width` words. Shorter items yield one, unless wordless."""

    def sliding_windows(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(tokens) - width + 1, lit(1)))
        return transform(starts, lambda start: F.slice(tokens, start, width))

    return items.select(
        "item_id", explode(bind_once(words(), sliding_windows)).alias("phrase")
    ).filter(F.size("phrase") > 0)


def find_phrases(
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Return `doc` (`doc_id`, `text_hash`), `phrase` and `start` for each match of each distinct `phrase` (word array).

    `start` is the zero-based position of the phrase's first word. Every other word may be up to `slop` positions from
    where an exact match would put it. `index` must be built from `docs`; if omitted, one is built for this search.
    """
    with Scratch(docs.sparkSession) as scratch:
        return stage_result(_match_phrases(docs, phrases, slop, index, scratch))


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Add columns measuring each document's overlap with word windows of the benchmark `items` (`item_id`, `text`).

    `n_words` is the word count, `n_hit` counts the words covered by a match, and `contaminated` flags any match.
    `item_ids` lists the distinct matching items as sorted strings. Null or empty text on either side has no words and
    never matches. Duplicate items count once. An item with a null id contributes to `n_hit` but is not listed.
    """
    with_counts = docs.withColumn("n_words", F.size(words()).cast("bigint"))
    joined, hits_col = join_as_struct(
        with_counts, document_key(), *_aggregate_hits(docs, items, width, slop, index)
    )
    return joined.withColumns(
        {
            "n_hit": coalesce(col(hits_col)["n_hit"], lit(0)),
            "item_ids": coalesce(col(hits_col)["item_ids"], array()),
            "contaminated": col(hits_col).isNotNull(),
        }
    ).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `with_contamination` would not flag, unchanged."""
    joined, hits_col = join_as_struct(
        docs, document_key(), *_aggregate_hits(docs, items, width, slop, index)
    )
    return joined.filter(col(hits_col).isNull()).drop(hits_col)


def _aggregate_hits(
    docs: DataFrame,
    items: DataFrame,
    width: int,
    slop: int,
    index: InvertedIndex | None,
) -> tuple[DataFrame, bool]:
    """Return `n_hit` and `item_ids` for each matched `doc`, and whether the result is small enough to broadcast."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    spans = sort_array(
        collect_set(struct("start", (col("start") + F.size("phrase")).alias("end")))
    )
    n_covered = aggregate(
        spans, struct(lit(0).alias("n"), lit(0).alias("end")), merge_span
    )["n"]
    item_ids = sort_array(collect_set(col("item_id").cast("string")))
    with Scratch(docs.sparkSession) as scratch:
        phrases = _AdaptiveJoinSide(
            build_word_windows(items, width).distinct(), scratch
        )
        matches = scratch.stage(
            _match_phrases(docs, phrases.rows, slop, index, scratch)
        )
        by_doc = phrases.join_to(matches, ["phrase"], "doc").groupBy("doc")
        hits = by_doc.agg(
            n_covered.cast("bigint").alias("n_hit"), item_ids.alias("item_ids")
        )
        hits, size = get_result_scratch(docs.sparkSession).stage_and_sum(
            hits, F.size("item_ids") + 1
        )
        return hits, size <= MAX_BROADCAST_ROWS


class _AdaptiveJoinSide:
    """The usually small side of a join. It is broadcast if its row count allows; otherwise hot keys are salted."""

    def __init__(self, rows: DataFrame, scratch: Scratch):
        self.rows, self._count = scratch.stage_and_sum(rows, lit(1))

    def join_to(
        self, large_df: DataFrame, keys: Sequence[str], spread_by: str = "doc_hash"
    ) -> DataFrame:
        if self._count <= MAX_BROADCAST_ROWS:
            return large_df.join(broadcast(self.rows), list(keys))
        return salted_lookup_join(large_df, self.rows, keys, spread_by, "inner")


def _match_phrases(
    docs: DataFrame,
    phrases: DataFrame,
    slop: int,
    index: InvertedIndex | None,
    scratch: Scratch,
) -> DataFrame:
    if index is None:
        postings_df = scratch.stage(postings(docs))
        index = InvertedIndex(postings_df, scratch.stage(_term_counts(postings_df)))
    plans = _AdaptiveJoinSide(
        _plan_lookups(phrases.select("phrase").distinct(), index, scratch), scratch
    )
    positions = scratch.stage(
        _intersect_postings(plans.rows.select("probe").distinct(), index, slop, scratch)
    )
    scratch.release(index.postings, index.counts)

    radius = (plans.rows.agg(F.max(F.size("phrase"))).first()[0] or 0) + 2 * slop
    by_doc = positions.groupBy("doc_hash").agg(
        collect_set(struct("position", "probe_id")).alias("places")
    )
    candidate_docs = _AdaptiveJoinSide(positions.select("doc_hash").distinct(), scratch)
    keyed = docs.select(_doc_hash(), document_key().alias("doc"), "text")
    texts = candidate_docs.join_to(keyed, ["doc_hash"], "doc").join(
        by_doc.hint("shuffle_hash"), "doc_hash"
    )
    exploded = texts.select("doc", "places", words().alias("words")).select(
        "doc", "words", inline("places")
    )
    context_start = greatest(col("position") - radius, lit(0))
    context_words = F.slice("words", context_start + 1, 2 * radius + 1)
    contexts = exploded.select(
        "doc",
        "probe_id",
        "position",
        context_start.alias("origin"),
        context_words.alias("near"),
    )

    def matches_at(word: Column, position: Column) -> Column:
        return get("near", position - col("origin")).eqNullSafe(word)

    def matches_within_slop(word: Column, offset: Column) -> Column:
        return exists(
            _offset_range(slop),
            lambda shift: matches_at(word, col("start") + offset + shift),
        )

    starts = transform(
        _offset_range(slop), lambda shift: col("position") - col("offset") + shift
    )
    candidates = plans.join_to(scratch.stage(contexts), ["probe_id"], "doc").withColumn(
        "start", explode(starts)
    )
    first_word_matches = matches_at(col("phrase")[0], col("start"))
    matches = candidates.filter(
        first_word_matches & array_min(transform("phrase", matches_within_slop))
    )
    return matches.select("doc", "phrase", "start").distinct()


def _offset_range(max_offset: int) -> Column:
    return sequence(lit(-max_offset), lit(max_offset))


def _plan_lookups(
    phrases: DataFrame, index: InvertedIndex, scratch: Scratch
) -> DataFrame:
    """Build a `probe` per phrase: its rarest terms, each with its `distance` from the rarest, which is at `offset`.

    Overlapping windows usually share a probe. Phrases containing a word missing from the index are dropped.
    """
    phrase_words = phrases.select(
        "phrase", posexplode("phrase").alias("offset", "word")
    )
    terms = scratch.stage(
        phrase_words.select("phrase", "offset", F.hash("word").alias("term"))
    )
    vocabulary = _AdaptiveJoinSide(terms.select("term").distinct(), scratch)
    frequencies = vocabulary.join_to(index.counts, ["term"], "term")
    with_counts = _AdaptiveJoinSide(frequencies, scratch).join_to(
        terms, ["term"], "phrase"
    )

    sorted_terms = sort_array(collect_list(struct("count", "offset", "term"))).alias(
        "terms"
    )
    matchable = (
        with_counts.groupBy("phrase")
        .agg(sorted_terms)
        .filter(F.size("terms") == F.size("phrase"))
    )
    offset = col("terms")[0]["offset"]
    probe = transform(
        F.slice("terms", 1, INTERSECTED_LISTS),
        lambda term: struct(
            term["term"].alias("term"), (term["offset"] - offset).alias("distance")
        ),
    )
    return matchable.select(
        "phrase",
        offset.alias("offset"),
        probe.alias("probe"),
        xxhash64(probe).alias("probe_id"),
    )


def _intersect_postings(
    probes: DataFrame, index: InvertedIndex, slop: int, scratch: Scratch
) -> DataFrame:
    """Return `doc_hash` and `position` of each probe's rarest term where the others occur at the expected distance."""
    terms = _AdaptiveJoinSide(
        probes.select(explode("probe.term").alias("term")).distinct(), scratch
    )
    postings_df = scratch.stage(terms.join_to(index.around(terms.rows), ["term"]))
    positions = _AdaptiveJoinSide(
        probes.withColumn("term", col("probe")[0]["term"]), scratch
    ).join_to(postings_df, ["term"])

    # Both words may be off by `slop`, in opposite directions.
    expanded = postings_df.select(
        "doc_hash", "term", "position", explode(_offset_range(2 * slop)).alias("shift")
    )
    posting_keys = expanded.select(
        xxhash64("doc_hash", "term", col("position") + col("shift")).alias("posting")
    )
    for rank in range(1, INTERSECTED_LISTS):
        probe_term = coalesce(get("probe", rank), col("probe")[0])
        join_key = xxhash64(
            "doc_hash", probe_term["term"], col("position") + probe_term["distance"]
        )
        positions = positions.withColumn("posting", join_key).join(
            posting_keys, "posting", "left_semi"
        )
    return positions.select("doc_hash", "position", xxhash64("probe").alias("probe_id"))
