"""Build a trie of conversations to find shared prefixes and measure the savings from prefix caching.

Each node is a distinct prefix of turns, and the root is the empty prefix. A node's members are the conversations with
that prefix. Texts are read once and then represented by digests. A node's 128-bit id is the XOR of hashes of its turns'
digests and depths, so all nodes are computed at once rather than level by level.

Subtree totals are rolled up in fixed-height depth bands (`compute_subtree_totals`). Heavy skew is supported: one node
may have a third of all conversations as members or children, and one conversation may have a third of all turns.

Turns are ordered by `turn` (nulls first), then role, then text. A null role or text is treated as empty, and a duplicate
row is an extra turn. Rows with a null `conv_id` and extra columns are ignored. Empty input has no nodes, not even a root.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from scenebook.llm.frames import Batches, word_count
from scenebook.operators import skew
from scenebook.operators.timeline import WindowAggregate, Timeline, total
from scenebook.sinks.scratch import Scratch, stage_result

BAND_HEIGHT = 8
TOTAL_COLUMNS = ("n_leaves", "saved_tokens")

# Maximum ids per row, and rows per output batch, when computing member digests.
RUN_LENGTH = 4096


@dataclass(frozen=True)
class Trie:
    """A conversation prefix trie. `ends` maps each `conv_id` to its terminal `node`. `nodes` has one row per node:

    - `node`: the node id. The smallest member `conv_id` and the `depth` together also form a unique key.
    - `parent_conv_id` (null for the root) and the `turn_digest` of the last turn.
    - `n_convs`, `n_children` and `n_leaves`: the number of members, children and leaves in the subtree.
    - `saved_tokens`: the words saved across the subtree if each node's turn is computed once for all its members.
    """

    nodes: DataFrame
    ends: DataFrame

    def report(self) -> DataFrame:
        """Return node statistics with `ends_sha256`, the digest of the ascending, comma-separated ids ending there."""
        digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(
            _compute_member_digests(self.ends), "node", "left"
        ).select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *TOTAL_COLUMNS,
            digest,
        )

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Add the `role` and `text` of each node's last turn, looked up in the `turns` used to build the trie."""
        texts = (
            _normalize_turns(turns)
            .select("conv_id", _turn_digest(), "role", "text")
            .distinct()
        )
        return self.nodes.join(texts, ["conv_id", "turn_digest"], "left")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    string_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return turns.select(col("conv_id").cast("bigint"), "turn", *string_cols).dropna(
        subset="conv_id"
    )


def _turn_digest() -> Column:
    return unhex(md5(concat_ws(":", octet_length("role"), "role", "text"))).alias(
        "turn_digest"
    )


def steps(turns: DataFrame) -> DataFrame:
    """Return each conversation's path from the root as rows of `conv_id`, `depth`, `turn_digest` and `n_words`.

    Depth 0 has no turn, so its digest is null.
    """
    with Scratch(turns.sparkSession) as scratch:
        order_cols = ["turn", "role", "tie_break", "row"]
        prepared = _with_tie_breaks(_normalize_turns(turns), scratch).withColumn(
            "row", monotonically_increasing_id()
        )
        prepared = prepared.select(
            "conv_id",
            *order_cols,
            _turn_digest(),
            word_count(col("text")).alias("n_words"),
        )
        prepared, n_turns = scratch.stage_and_sum(prepared, lit(1))

        numbered = Timeline(prepared, ["conv_id"], order_cols, n_turns).scan(
            prepared, before={"earlier": total(lit(1))}
        )
        depths = when(isnull("earlier"), lit([0, 1])).otherwise(
            array(col("earlier") + 1)
        )
        with_root = numbered.withColumn("depth", explode(depths))
        has_turn = col("depth") > 0
        digest = when(has_turn, col("turn_digest"))
        n_words = when(has_turn, col("n_words")).otherwise(0)
        return stage_result(
            with_root.select(
                "conv_id",
                "depth",
                digest.alias("turn_digest"),
                n_words.alias("n_words"),
            )
        )


def _with_tie_breaks(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `tie_break`, the text of tied turns. Other texts are shuffled only if the ties are too many to broadcast."""
    keyed_turns = turns.withColumn("place", xxhash64("conv_id", "turn", "role"))
    ties, n_ties = scratch.stage_and_sum(
        keyed_turns.groupBy("place").count().filter("count > 1"), lit(1)
    )
    if n_ties > skew.MAX_BROADCAST_ROWS:
        return turns.withColumn("tie_break", col("text"))
    with_tie_counts = keyed_turns.join(broadcast(ties), "place", "left")
    return with_tie_counts.withColumn(
        "tie_break", when(isnotnull("count"), col("text"))
    )


def build_trie(path_steps: DataFrame, band_height: int = BAND_HEIGHT) -> Trie:
    """Build the trie from the output of `steps`. `band_height` must be at least 2 and does not affect the result."""
    if band_height < 2:
        raise ValueError("A band needs at least two levels")
    with Scratch(path_steps.sparkSession) as scratch:
        path_steps, n_steps = scratch.stage_and_sum(path_steps, lit(1))
        paths = scratch.stage(_with_node_ids(path_steps, n_steps))
        height = paths.agg(F.max("depth")).first()[0] or 0

        by_node = paths.groupBy("node", "parent", "depth", "turn_digest", "n_words")
        nodes = scratch.stage(
            by_node.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
        )
        nodes = scratch.stage(
            _with_parent_and_child_count(nodes, n_salts=math.isqrt(n_steps) + 1)
        )

        metric_exprs = [
            (col("n_children") == 0).cast("bigint"),
            (col("n_convs") - 1) * col("n_words"),
        ]
        node_metrics = nodes.withColumns(
            dict(zip(TOTAL_COLUMNS, metric_exprs, strict=True))
        )
        totals = compute_subtree_totals(
            node_metrics, TOTAL_COLUMNS, paths, height, band_height, scratch
        ).select("node", *TOTAL_COLUMNS)

        terminal_node = struct(
            *(
                bit_xor(step_hash).alias(half)
                for half, step_hash in _step_hashes().items()
            )
        )
        ends = path_steps.groupBy("conv_id").agg(terminal_node.alias("node"))
        return Trie(
            stage_result(nodes.join(totals, "node").drop("n_words")), stage_result(ends)
        )


def _step_hashes() -> dict[str, Column]:
    """Return the hashes that a step XORs into the high and low halves of the node id."""
    return {
        "high": xxhash64("depth", "turn_digest"),
        "low": xxhash64("turn_digest", "depth"),
    }


def _with_node_ids(path_steps: DataFrame, n_steps: int) -> DataFrame:
    """Add the ids of the `node` that each step leads to and of its `parent`."""
    hashes = _step_hashes()
    xor_aggs = {
        half: WindowAggregate(step_hash, bit_xor) for half, step_hash in hashes.items()
    }
    prefix_hashes = Timeline(path_steps, ["conv_id"], ["depth"], n_steps).scan(
        path_steps, before=xor_aggs
    )
    node = struct(
        *(
            zeroifnull(half).bitwiseXOR(step_hash).alias(half)
            for half, step_hash in hashes.items()
        )
    )
    return prefix_hashes.withColumns(
        {"node": node, "parent": when(col("depth") > 0, struct(*hashes))}
    ).drop(*hashes)


def _with_parent_and_child_count(nodes: DataFrame, n_salts: int) -> DataFrame:
    """Replace `parent` with `parent_conv_id` and add `n_children`. The parent join uses `n_salts` salts to limit skew."""
    salted = nodes.withColumn("salt", pmod("node.low", lit(n_salts)))
    partial_counts = salted.filter("depth > 0").groupBy("parent", "salt").count()
    child_counts = partial_counts.groupBy(col("parent").alias("node")).agg(
        F.sum("count").alias("n_children")
    )
    parents = partial_counts.drop("count").join(
        nodes.select("node", "conv_id").toDF("parent", "parent_conv_id"), "parent"
    )
    joined = salted.join(parents, ["parent", "salt"], "left").join(
        child_counts, "node", "left"
    )
    return joined.fillna(0, "n_children").drop("parent", "salt")


def compute_subtree_totals(
    nodes: DataFrame,
    value_cols: Sequence[str],
    paths: DataFrame,
    height: int,
    band_height: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the `node`, `depth` and `conv_id` of each node, with `value_cols` summed over its subtree.

    `paths` gives the `node` at each `depth` of each `conv_id`, down to `height`. Levels are grouped into bands, and each
    node propagates its values only to ancestors in the same band. The band roots form a tree that is shorter by a factor
    of `band_height` and is aggregated recursively. Finally, each band root propagates its total to its ancestors in the
    band above. No row explodes into more than `band_height` rows, and the number of rounds is logarithmic in the height.
    """
    depth = col("depth")
    band = call_function("div", depth, lit(band_height)).alias("band")
    band_paths = paths.groupBy("conv_id", band).agg(
        sort_array(collect_list(struct(depth, "node"))).alias("chain")
    )

    def propagate_to_ancestors(df: DataFrame) -> DataFrame:
        prefix_length = (depth % band_height + 1).cast("int").alias("reach")
        joined = df.select("conv_id", band, prefix_length, *value_cols).join(
            band_paths, ["conv_id", "band"]
        )
        return joined.select(
            inline(F.slice("chain", 1, col("reach"))), "conv_id", *value_cols
        )

    def sum_by_node(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in value_cols)
        return df.groupBy(depth, "node").agg(F.min("conv_id").alias("conv_id"), *sums)

    def select_band_roots(df: DataFrame) -> DataFrame:
        return df.filter(depth % band_height == 0).withColumn("depth", band)

    if height < band_height:
        return sum_by_node(propagate_to_ancestors(nodes))
    band_paths = scratch.stage(band_paths)
    band_totals = scratch.stage(sum_by_node(propagate_to_ancestors(nodes)))
    root_totals = compute_subtree_totals(
        select_band_roots(band_totals),
        value_cols,
        select_band_roots(paths),
        height // band_height,
        band_height,
        scratch,
    )
    lower_band_totals = propagate_to_ancestors(
        root_totals.filter(depth > 0).withColumn("depth", depth * band_height - 1)
    )
    return sum_by_node(band_totals.unionByName(lower_band_totals))


def _compute_member_digests(members: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each `node`.

    Hashing is sequential, so all of a node's ids must pass through one task. They are sorted and concatenated into runs
    in parallel, then streamed through that task without being held in memory all at once.
    """
    sorted_members = members.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    with_run_ids = sorted_members.withColumn(
        "run", call_function("div", monotonically_increasing_id(), lit(RUN_LENGTH))
    )
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    runs = with_run_ids.groupBy("node", "run").agg(
        F.min("conv_id").alias("first"), ids.alias("ids")
    )
    sorted_runs = (
        runs.repartition("node")
        .sortWithinPartitions("node", "first")
        .select("node.*", "ids")
    )
    digests = sorted_runs.mapInArrow(
        _hash_sorted_runs, "high long, low long, ends_sha256 string"
    )
    return digests.select(struct("high", "low").alias("node"), "ends_sha256")


def _hash_sorted_runs(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        runs = (
            run
            for batch in batches
            for run in zip(*batch.to_pydict().values(), strict=True)
        )
        for node, node_runs in groupby(runs, key=lambda run: run[:2]):
            digest = hashlib.sha256()
            for index, (*_, ids) in enumerate(node_runs):
                digest.update(b"," + ids if index else ids)
            yield *node, digest.hexdigest()

    for rows in batched(iter_digests(), RUN_LENGTH):
        highs, lows, hex_digests = zip(*rows, strict=True)
        yield pa.record_batch({"high": highs, "low": lows, "ends_sha256": hex_digests})
