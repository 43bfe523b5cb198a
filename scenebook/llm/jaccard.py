"""Exact Jaccard self-join on word shingles, based on the size-aware approach of Deng, Tao and Li (SIGMOD 2018).

With shingles sorted rarest first, two similar sets share a token in their short prefixes, and a token pair in prefixes
one token longer. Small ("light") sets are indexed by those pairs. Large ("heavy") sets would have too many pairs, so
they are indexed by single tokens. The size threshold between the two is chosen to minimize the estimated cost.

A posting list can hold a third of the corpus, so its candidate pairs are never materialized:

1. Each set is verified against one leader, the most typical set in its posting lists. This connects groups of
   near-duplicates in linear time, and resolves every list whose sets are all connected.
2. A cluster whose members diverge from its leader leaves many lists unresolved. While that would make the next step
   expensive, each unmatched set is verified against a few neighbours from its shortest lists, and the connected
   components are contracted.
3. The remaining lists are grouped by leader and partitioned into tiles of roughly equal, bounded work. A task scans the
   lists in its tile, verifies only sets that it has not connected yet, and returns just the edges that connect them.

Shingles are compared by 58-bit hashes. Nothing else is approximate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from scenebook.functions.columns import unique_column_name
from scenebook.llm.batches import (
    lengths_to_offsets,
    flatten_list_array,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from scenebook.llm.frames import hash_join, sanitized_text
from scenebook.llm.shingles import HASH_BITS, build_shingle_sets, text_digest
from scenebook.operators.graphs import connected_components
from scenebook.operators.skew import first_row_per_key, salted_lookup_join
from scenebook.sinks.scratch import Scratch, stage_result

# Approximate cost of shuffling one posting, relative to scanning one.
POSTING_COST = 32
# Larger sets have too many token pairs to be worth including in the cost estimate.
MAX_LIGHT_SIZE = 256
# The work in a tile can be quadratic in its number of sets, however small they are.
MIN_BLOCK_SETS, MAX_BLOCK_SETS = 16, 1024
# A neighbour pass costs about as much as replicating every set to this many tiles.
PASS_COST = 3

EDGES_SCHEMA = "a long, b long, n_shared long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`%.

    The other fields affect performance only. Sets of up to `boundary` shingles are light; None selects the threshold
    by estimated cost. A tile holds two blocks of about `block_tokens` tokens.
    """

    shingle_words: int = 5
    min_percent: int = 75
    boundary: int | None = None
    block_tokens: int = 1 << 19

    def links(self, n_shared, size, other_size):
        """Return whether two sets meet the similarity threshold. Accepts scalars, arrays or columns."""
        return 100 * n_shared >= self.min_percent * (size + other_size - n_shared)


def components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the document's connected component.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle counts as one shingle.
    A null text or a text without words has no shingles and matches nothing, not even an identical text. Null ids are
    ignored when labelling a component, so `component_id` is null only if all its ids are null.
    """
    digest_col = unique_column_name("_digest", docs)
    component_col = unique_column_name("_found", docs)
    lookup = _groups(docs, config).select(
        col("digest").alias(digest_col), struct("size", "least_id").alias(component_col)
    )
    joined = salted_lookup_join(
        docs.withColumn(digest_col, text_digest()), lookup, [digest_col], "doc_id"
    )
    size = col(component_col)["size"]
    min_id = col(component_col)["least_id"]
    component_id = when(size > 0, min_id).otherwise(col("doc_id").cast("bigint"))
    return joined.withColumns({"n_shingles": size, "component_id": component_id}).drop(
        digest_col, component_col
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per component: the one with the smallest `doc_id`, nulls last.

    Ties on the id are broken by text digest. Each document without words is kept once.
    """
    representatives = _groups(docs, config).filter("digest = first_digest")
    retained_keys = representatives.select(
        struct("digest", col("least_id").alias("doc_id")).alias("key"), "size"
    )
    # Include the id in the join key to avoid skew: otherwise all copies of a text would go to one task.
    join_key = struct(
        text_digest().alias("digest"), col("doc_id").cast("bigint").alias("doc_id")
    )
    joined = hash_join(
        docs.select(join_key.alias("key"), struct("*").alias("row")),
        retained_keys,
        "key",
    )
    retained_rows = joined.filter(
        col("size").isNotNull() | ~sanitized_text("row.text").rlike(r"[^\x20\x09-\x0D]")
    )
    return first_row_per_key(retained_rows, ["key"], ["key"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts as `doc_id`, `other_id`, `n_shared` and `n_union`.

    Each text is identified by its smallest id. The output is quadratic in the size of a near-duplicate group. To group
    documents, use `components`.
    """
    with Scratch(docs.sparkSession) as scratch:
        sets = build_shingle_sets(
            docs, config.shingle_words, config.min_percent, scratch
        )
        postings = _build_postings(sets, config, scratch)
        initial_labels = _select_leaders(postings, scratch).withColumns(
            {"label": col("node"), "home": col("leader")}
        )
        edges = (
            _Camps(postings, initial_labels, config, scratch)
            .scan(sets, every_link=True)
            .distinct()
        )
        for side in "ab":
            edges = edges.join(
                sets.select("node", "doc_id", "size").toDF(
                    side, f"id_{side}", f"size_{side}"
                ),
                side,
            )
        return stage_result(
            edges.select(
                least("id_a", "id_b").alias("doc_id"),
                greatest("id_a", "id_b").alias("other_id"),
                "n_shared",
                (col("size_a") + col("size_b") - col("n_shared")).alias("n_union"),
            )
        )


def _groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `digest` and `size`, with its component's `least_id` and that id's `first_digest`."""
    with Scratch(docs.sparkSession) as scratch:
        sets = build_shingle_sets(
            docs, config.shingle_words, config.min_percent, scratch
        )
        node_components = _find_connected_components(
            sets, _build_postings(sets, config, scratch), config, scratch
        )

        nodes = (
            sets.drop("tokens")
            .join(node_components, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        nodes, n_nodes = scratch.stage_and_sum(nodes, lit(1))
        first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
        representatives = nodes.groupBy("component").agg(
            first_doc["doc_id"].alias("least_id"),
            first_doc["digest"].alias("first_digest"),
        )
        joined = salted_lookup_join(
            nodes, representatives, ["component"], "node", row_count=n_nodes
        )
        return stage_result(joined.select("digest", "size", "least_id", "first_digest"))


def _prefix_length(config: SimilarityConfig) -> Column:
    """Return the length of the prefix that must contain the first token a set shares with any similar set."""
    return (
        F.size("tokens") - expr(f"(size * {config.min_percent} + 99) div 100") + 1
    ).cast("int")


def choose_size_threshold(sets: DataFrame, config: SimilarityConfig) -> int:
    """Return the size limit for light sets that minimizes the estimated cost of shuffling and scanning postings.

    Tokens of equal frequency mostly come from one passage, so their pair's posting list is assumed to be as long as
    their individual lists.
    """
    prefix = F.slice("tokens", 1, _prefix_length(config))
    small_sets = sets.filter(
        (F.size("tokens") > 0) & (col("size") <= MAX_LIGHT_SIZE)
    ).select(
        "size",
        transform(prefix, lambda token: F.pow(2, shiftright(token, HASH_BITS))).alias(
            "lengths"
        ),
    )

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def estimate_pair_scan_cost(length: Column) -> Column:
        n_same_frequency = F.size("lengths") - F.size(array_remove("lengths", length))
        return length * n_same_frequency * (n_same_frequency - 1) / 2

    n = F.size("lengths")
    heavy_cost = POSTING_COST * n + array_sum(col("lengths"))
    light_cost = POSTING_COST * n * (n + 1) / 2 + array_sum(
        transform(array_distinct("lengths"), estimate_pair_scan_cost)
    )
    savings = [
        (0, 0.0),
        *sorted(
            small_sets.groupBy("size").agg(F.sum(heavy_cost - light_cost)).collect()
        ),
    ]
    return savings[np.cumsum([saving for _, saving in savings]).argmax()][0]


def _build_postings(
    sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build the postings that can yield candidate pairs, each with its list's `pivot` (the list's most typical set).

    A posting list's `signature` is a token or a token pair. If it is the first one two sets share, the remaining tokens
    bound their overlap, and hence the size of a matching set. That upper bound is the posting's `reach`.
    """
    size_threshold = (
        choose_size_threshold(sets, config)
        if config.boundary is None
        else config.boundary
    )
    log_frequency_sum = aggregate(
        "tokens", lit(0.0), lambda acc, token: acc + shiftright(token, HASH_BITS)
    )
    tie_break = pmod(xxhash64("digest"), lit(1 << 24)) / (1 << 44)
    prefix_length = _prefix_length(config)
    prefixes = sets.filter(F.size("tokens") > 0).select(
        "node",
        "size",
        (log_frequency_sum / col("size") + tie_break).alias("typical"),
        F.size("tokens").alias("n_tokens"),
        prefix_length.alias("prefix"),
        F.slice("tokens", 1, prefix_length + 1).alias("rarest"),
    )

    def build_entry(signature: Column, n_skipped: Column) -> Column:
        max_overlap = (col("n_tokens") - n_skipped).cast("bigint")
        max_match_size = floor(
            max_overlap * (100 + config.min_percent) / config.min_percent
        ) - col("size")
        return struct(signature.alias("signature"), max_match_size.alias("reach"))

    def build_pair_entries(second: Column, position: Column) -> Column:
        return transform(
            F.slice("rarest", 1, position),
            lambda first: build_entry(xxhash64(first, second), position - 1),
        )

    token_entries = transform(F.slice("rarest", 1, col("prefix")), build_entry)
    # A light set needs single-token postings only to match heavy sets, or if one shared token can be enough to match.
    required_entries = F.filter(
        token_entries,
        lambda entry: (entry["reach"] > size_threshold)
        | (col("prefix") == col("n_tokens")),
    )
    light_entries = concat(
        flatten(transform("rarest", build_pair_entries)), required_entries
    )
    entries = inline(
        when(col("size") <= size_threshold, light_entries).otherwise(token_entries)
    )
    postings, n_postings = scratch.stage_and_sum(
        prefixes.select("node", "size", "typical", entries), lit(1)
    )

    list_stats = postings.groupBy("signature").agg(
        count("*").alias("length"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        max_by("node", "typical").alias("pivot"),
        F.max("typical").alias("rank"),
    )
    joined = salted_lookup_join(
        postings,
        list_stats.filter("length > 1"),
        ["signature"],
        "node",
        "inner",
        n_postings,
    )
    candidate_postings = joined.filter("reach >= least_size AND size <= most_reach")
    return scratch.stage(
        candidate_postings.select("signature", "node", "size", "reach", "pivot", "rank")
    )


def _select_leaders(postings: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.stage(
        postings.groupBy("node").agg(
            max_by("pivot", "rank").alias("leader"), F.max("rank").alias("rank")
        )
    )


def _find_connected_components(
    sets: DataFrame, postings: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the `component` of each `node`, excluding component roots.

    In the intermediate results, sets with the same `label` are known to be connected, and `home` is the label of the
    sets that matched the node's leader.
    """
    verified = _verify_pairs(_select_leaders(postings, scratch), "leader", sets, config)
    label = when(col("linked"), col("leader")).otherwise(col("node"))
    labels = scratch.stage(
        verified.withColumns({"label": label, "home": col("leader")}).drop("linked")
    )
    known_edges = labels.select("node", "label")
    leader_groups = _Camps(postings, labels, config, scratch)

    n_passes, previous_cost = 0, math.inf
    # Iterate while both the remaining cost and the previous pass's savings exceed the cost of a pass.
    while PASS_COST * leader_groups.n_members < min(
        leader_groups.n_copies, previous_cost - leader_groups.n_copies
    ):
        new_edges = _verify_pairs(
            leader_groups.neighbours(n_passes, scratch), "neighbour", sets, config
        ).filter("linked")
        known_edges = connected_components(
            known_edges.union(new_edges.select("node", "neighbour")).toDF("a", "b")
        )
        for col_name in ("label", "home"):
            joined = salted_lookup_join(
                labels, known_edges.toDF(col_name, "component"), [col_name], "node"
            )
            labels = scratch.stage(
                joined.withColumn(col_name, coalesce("component", col_name)).drop(
                    "component"
                )
            )
        n_passes = n_passes + 1
        previous_cost = leader_groups.n_copies
        leader_groups = _Camps(postings, labels, config, scratch)
    return connected_components(
        known_edges.union(
            leader_groups.scan(sets, every_link=False).select("a", "b")
        ).toDF("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, candidate_col: str, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add `linked`: whether each `node` matches the set in `candidate_col`, which may be a skewed join key."""
    token_sets = sets.filter(F.size("tokens") > 0).select("node", "size", "tokens")
    joined = salted_lookup_join(
        pairs,
        token_sets.toDF(candidate_col, "other_size", "other_tokens"),
        [candidate_col],
        "node",
        "inner",
    )
    n_shared = F.size(array_intersect("tokens", "other_tokens")).cast("bigint")
    is_match = config.links(n_shared, col("size"), col("other_size"))
    return joined.join(token_sets, "node").select(
        *pairs.columns, is_match.alias("linked")
    )


class _Camps:
    """Unresolved posting lists (those whose sets have different labels), grouped by leader.

    Each list is assigned to the group (`camp`) of the highest-ranked leader among its sets, so a set is shuffled to few
    groups however many lists it is in. A group's sets are hash-partitioned into blocks, and each pair of blocks is a
    tile. Sets connected to the group's leader get separate blocks, which need not be compared with each other; the
    unmatched sets are flagged `loose`. At the maximum block size, the `n_members` rows are replicated to `n_copies`
    rows across all tiles.
    """

    def __init__(
        self,
        postings: DataFrame,
        labels: DataFrame,
        config: SimilarityConfig,
        scratch: Scratch,
    ):
        self._similarity = config
        labelled, self._n_entries = scratch.stage_and_sum(
            postings.drop("rank").join(labels, "node"), lit(1)
        )
        list_stats = labelled.groupBy("signature").agg(
            (F.min("label") != F.max("label")).alias("mixed"),
            max_by("leader", "rank").alias("camp"),
            max_by("home", "rank").alias("camp_label"),
        )
        unresolved_lists = scratch.stage(list_stats.filter("mixed"))
        self._entries = salted_lookup_join(
            labelled, unresolved_lists, ["signature"], "node", "inner", self._n_entries
        )

        is_unmatched = (col("label") != col("camp_label")).alias("loose")
        entries = collect_list(struct("signature", "reach")).alias("entries")
        members = self._entries.groupBy(
            "camp", "node", "size", "label", is_unmatched
        ).agg(entries)
        self._members, self.n_members = scratch.stage_and_sum(members, lit(1))

        n_unmatched, n_matched, n_unmatched_blocks, n_matched_blocks = map(
            col, ("n_loose", "n_own", "loose_blocks", "own_blocks")
        )
        costs = n_unmatched * (
            n_unmatched_blocks + n_matched_blocks
        ) + n_matched * n_unmatched_blocks, n_unmatched * (n_unmatched / 2 + n_matched)
        totals = self._blocks(MAX_BLOCK_SETS).agg(
            *(zeroifnull(F.sum(cost)) for cost in (*costs, n_unmatched))
        )
        self.n_copies, self._n_pairs, self._n_loose = totals.first()

    def _blocks(self, sets_per_block: int) -> DataFrame:
        """Count each group's matched and unmatched sets and blocks, with up to about `sets_per_block` sets in each."""
        is_unmatched = col("loose")
        block_fraction = least(
            greatest(
                col("size") / self._similarity.block_tokens, lit(1 / sets_per_block)
            ),
            lit(1.0),
        )
        group_stats = self._members.groupBy("camp").agg(
            count_if(is_unmatched).alias("n_loose"),
            count_if(~is_unmatched).alias("n_own"),
            ceil(F.sum(when(is_unmatched, block_fraction))).alias("loose_blocks"),
            ceil(F.sum(when(~is_unmatched, block_fraction))).alias("own_blocks"),
        )
        return group_stats.fillna(0)

    def neighbours(self, seed: int, scratch: Scratch) -> DataFrame:
        """Return candidate pairs of an unmatched `node` and a differently labelled `neighbour` from its shortest lists.

        Each posting list contributes one candidate: its pivot for seed 0, otherwise a set sampled using the seed. The
        number of pairs is capped at `n_members`, so the fewer sets are unmatched, the more candidates each gets.
        """
        priority = (
            xxhash64("signature", "node", lit(seed))
            if seed
            else col("node") == col("pivot")
        )
        candidates = self._entries.groupBy("signature").agg(
            count("*").alias("length"),
            max_by("node", priority).alias("neighbour"),
            max_by("label", priority).alias("its_label"),
        )
        joined = salted_lookup_join(
            self._entries,
            scratch.stage(candidates),
            ["signature"],
            "node",
            "inner",
            self._n_entries,
        )
        unverified = joined.filter(
            "label != camp_label AND label != its_label AND neighbour != leader"
        )
        ranked_neighbours = array_distinct(
            sort_array(collect_list(struct("length", "neighbour")))["neighbour"]
        )
        top_neighbours = unverified.groupBy("node").agg(
            F.slice(ranked_neighbours, 1, self.n_members // self._n_loose).alias(
                "nearest"
            )
        )
        return scratch.stage(
            top_neighbours.select("node", explode("nearest").alias("neighbour"))
        )

    def scan(self, sets: DataFrame, every_link: bool) -> DataFrame:
        """Return edges between sets with different labels: all if `every_link`, else enough to preserve connectivity.

        Blocks are sized so that no tile has much more than one task's share of all pairs.
        """
        config = self._similarity
        n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sets_per_block = min(
            max(math.sqrt(self._n_pairs / n_partitions), MIN_BLOCK_SETS), MAX_BLOCK_SETS
        )
        node_hash = xxhash64("node")
        is_unmatched = col("loose")
        n_unmatched_blocks = col("loose_blocks")
        n_matched_blocks = col("own_blocks")
        block_assignments = salted_lookup_join(
            self._members,
            self._blocks(sets_per_block),
            ["camp"],
            "node",
            "inner",
            self.n_members,
        ).select(
            *self._members.columns,
            when(is_unmatched, pmod(node_hash, n_unmatched_blocks))
            .otherwise(n_unmatched_blocks + pmod(node_hash, n_matched_blocks))
            .alias("block"),
            (
                n_unmatched_blocks + when(is_unmatched, n_matched_blocks).otherwise(0)
            ).alias("n_partners"),
        )
        with_tokens = block_assignments.join(
            sets.filter(F.size("tokens") > 0).select("node", "tokens"), "node"
        )
        tiles = with_tokens.withColumn(
            "partner", explode(sequence(lit(0), col("n_partners") - 1))
        ).withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        by_tile = tiles.repartition("camp", "low", "high").groupBy(
            "camp", "low", "high"
        )
        return by_tile.applyInArrow(
            lambda tile: _find_tile_edges(tile, config, every_link), EDGES_SCHEMA
        )


def _find_tile_edges(
    tile: pa.Table, config: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Probe the inverted index of the tile's high block with each set in its low block, and verify the candidates."""
    nodes, sizes, blocks = (tile[name].to_numpy() for name in ("node", "size", "block"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    labels = tile["label"].to_numpy().copy()
    tokens, token_offsets = flatten_list_array(tile["tokens"])
    codes = tokens.dictionary_encode().indices.to_numpy()
    n_tokens = np.diff(token_offsets)
    entries, entry_offsets = flatten_list_array(tile["entries"])
    signatures, max_match_sizes = (field.to_numpy() for field in entries.flatten())
    entry_rows = segment_ids(entry_offsets)

    index = np.flatnonzero(blocks[entry_rows] == high)
    index = index[np.argsort(signatures[index])]
    list_starts, list_ends = (
        np.searchsorted(signatures[index], signatures, side)
        for side in ("left", "right")
    )

    def find_candidates(row: int) -> np.ndarray:
        row_slice = slice(*entry_offsets[row : row + 2])
        lengths = list_ends[row_slice] - list_starts[row_slice]
        hits = index[concat_ranges(list_starts[row_slice], lengths)]
        size_mask = (max_match_sizes[hits] >= sizes[row]) & (
            sizes[entry_rows[hits]] <= np.repeat(max_match_sizes[row_slice], lengths)
        )
        candidates = np.flatnonzero(np.bincount(entry_rows[hits[size_mask]]))
        return candidates[candidates > row] if low == high else candidates

    edges, token_mask = [], np.zeros(len(codes), bool)
    for row in np.flatnonzero(blocks == low):
        row_codes = codes[token_offsets[row] : token_offsets[row + 1]]
        token_mask[row_codes] = True
        candidates, batch_size = find_candidates(row), 4
        # Start with a small batch: one edge may connect the set to all the remaining candidates.
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            overlaps = segment_sums(
                token_mask[codes[concat_ranges(token_offsets[batch], n_tokens[batch])]],
                lengths_to_offsets(n_tokens[batch]),
            )
            is_match = config.links(overlaps, sizes[row], sizes[batch])
            for other_row, n_shared in zip(batch[is_match], overlaps[is_match]):
                if labels[other_row] != labels[row]:
                    edges.append((*sorted(nodes[[row, other_row]]), n_shared))
                    if not every_link:
                        labels[labels == labels[other_row]] = labels[row]
        token_mask[row_codes] = False
    return pa.table(
        dict(zip(("a", "b", "n_shared"), np.array(edges, np.int64).reshape(-1, 3).T))
    )
