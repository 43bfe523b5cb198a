"""Mixing sources to target weights, in built-in functions only. A token here is a word.

1. The sources share the mix by weight. None gives more than `max_epochs` times its size; the others make up for it.
2. The mix is a row of seats for blocks of equally many tokens. They go to the sources by the Sainte-Laguë method, and
   consecutive seats form a shard. So each shard has whole-numbered quotas close to the mix's proportions.
3. A source's documents are laid end to end in seeded order, once per epoch, and cut into blocks. Its seats draw those
   in seeded order, all blocks of one epoch before any of the next.

The texts are read once, to count their words. Only `Mix.passages` moves them. Seats, blocks and documents grow
with the corpus, so they are never broadcast.

A null source is a source like any other, and a null text has no words. A source without a positive, finite weight gives
nothing. Repeated rows count each on their own. Other columns are ignored, and no documents give an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from scenebook.functions.columns import bind_once
from scenebook.llm import apportionment
from scenebook.llm.frames import WHITE_SPACE, document_key, word_count
from scenebook.operators.skew import broadcast_or_salted_join, deduplicate_by_key
from scenebook.operators.timeline import Timeline, total
from scenebook.session import materialize_with_metrics
from scenebook.sinks.scratch import Scratch, stage_result


@dataclass(frozen=True)
class MixConfig:
    """The mix has `share` times as many tokens as the documents, in shards of `shard_blocks` blocks.

    A block has `block_tokens` tokens, or fewer if the sources would otherwise average under `min_blocks` blocks.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    min_blocks: int = 512
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The `documents` with their `offset` in their source, and the `blocks` that were drawn, each with its `seat`."""

    documents: DataFrame
    blocks: DataFrame
    block_tokens: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """The `n_blocks` of each `source` in each `shard`."""
        return self.blocks.groupBy("shard", "party.source").agg(
            count("*").alias("n_blocks")
        )

    def usage(self) -> DataFrame:
        """Per input row: `doc_id`, `source`, `size`, its source's `source_size` and `target`, and the words `taken`."""
        taken = (
            self._cuts().groupBy("party", "offset").agg(F.sum("n_words").alias("taken"))
        )
        worded = self.documents.filter("size > 0").join(
            taken.hint("merge"), ["party", "offset"], "left"
        )
        everything = worded.unionByName(
            self.documents.filter("size = 0"), allowMissingColumns=True
        )
        return everything.select(
            "doc.doc_id",
            "party.source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """The mix of the `docs` it was made from: one row for each stretch of a document in a block.

        `shard`, `seat` and `place` give their order. `text` is `n_words` words of `doc_id` from `first_word` on, each
        with the white space that follows it.
        """
        cut = struct(
            "shard",
            "seat",
            "place",
            "party.source",
            "doc.doc_id",
            "first_word",
            "n_words",
        )
        wanted = (
            self._cuts()
            .groupBy("doc", "party", "offset")
            .agg(collect_list(cut).alias("cuts"))
        )
        texts = deduplicate_by_key(
            docs.select(document_key().alias("doc"), "text"), "doc"
        )

        def with_texts(words: Column) -> Column:
            def text(cut: Column) -> Column:
                return array_join(
                    F.slice(words, cut["first_word"] + 1, cut["n_words"]), ""
                )

            return transform("cuts", lambda cut: cut.withField("text", text(cut)))

        words = regexp_extract_all("text", lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0)
        return wanted.join(texts, "doc").select(inline(bind_once(words, with_texts)))

    def write_shards(self, docs: DataFrame, path: str) -> None:
        """Write the `passages` to a new Parquet folder, with one file per shard in the order of the mix."""
        ordered = (
            self.passages(docs)
            .repartition("shard")
            .sortWithinPartitions("shard", "seat", "place")
        )
        ordered.write.partitionBy("shard").parquet(path)

    def _cuts(self) -> DataFrame:
        """Where the documents and the drawn blocks overlap."""
        epochs = self.documents.filter("size > 0").withColumn(
            "epoch", explode(lit(list(range(self.max_epochs))))
        )
        start = col("epoch") * col("source_size") + col("offset")
        end = start + col("size")
        block_start = col("block") * self.block_tokens
        touched = sequence(
            _int_div(start, self.block_tokens), _int_div(end - 1, self.block_tokens)
        )
        first = greatest(start, block_start)
        overlap = {
            "first_word": first - start,
            "n_words": least(end, block_start + self.block_tokens) - first,
            "place": first - block_start,
        }
        in_blocks = epochs.withColumn("block", explode(touched)).join(
            self.blocks.hint("merge"), ["party", "block"]
        )
        return in_blocks.withColumns(overlap)


def _int_div(amount: Column, unit: Column | int) -> Column:
    return call_function("div", amount, lit(unit))


def _source_join_key() -> Column:
    """The source as a join key under which null equals null."""
    return struct(col("source").cast("string").alias("source")).alias("party")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """A `weight` for each `source`: the given ones over and over, for the sources by code point with null last."""
    sources, size = materialize_with_metrics(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered = Timeline(sources, [], ["unnamed", "source"], size["rows"]).scan(
        sources, before={"n": total(lit(1))}
    )
    weight = lit([float(weight) for weight in weights])[
        (zeroifnull("n") % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` by a table of `source` and `weight`. Several weights of one source add up.

    Each source's tokens are within about one block of its target. The mix does not depend on the order or the
    partitioning of the rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        sized = docs.select(
            document_key().alias("doc"),
            _source_join_key(),
            word_count(col("text")).alias("size"),
        )
        sized, n_tokens = scratch.stage_and_sum(sized, col("size"))
        sources, n_sources = scratch.stage_and_sum(
            _join_source_weights(sized, weights), lit(1)
        )

        budget = recipe.share * n_tokens
        block_tokens = max(
            1,
            min(
                recipe.block_tokens, int(budget / max(1, recipe.min_blocks * n_sources))
            ),
        )
        sources = _with_quotas(
            sources, budget, block_tokens, recipe.max_epochs, n_sources
        )
        n_seats = round(
            sources.agg(F.sum(col("votes").cast("decimal(38, 9)"))).first()[0] or 0
        )
        seats = apportionment.allocate_seats(sources, n_seats, n_sources).hint("merge")

        blocks = seats.join(
            _order_blocks_for_sampling(sources, block_tokens, recipe.seed),
            ["party", "turn"],
        )
        blocks = blocks.select(
            _int_div(col("seat"), recipe.shard_blocks).alias("shard"),
            "seat",
            "party",
            "block",
        )
        documents = _with_token_offsets(
            broadcast_or_salted_join(sized, sources, ["party"], "doc", n_sources),
            recipe.seed,
        )
        return MixPlan(
            stage_result(documents),
            stage_result(blocks),
            block_tokens,
            recipe.max_epochs,
        )


def _join_source_weights(sized: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    usable = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_join_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources = sized.groupBy("party").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    return sources.join(usable, "party", "left").fillna(0, "weight")


def _with_quotas(
    sources: DataFrame,
    budget: float,
    block_tokens: int,
    max_epochs: int,
    n_sources: int,
) -> DataFrame:
    """Add each source's `target` in tokens, and its `votes` and `max_seats` in blocks.

    A source that is to give all it can also claims its last block, the only one that may be short.
    """
    limit = col("source_size") * max_epochs
    level = apportionment.compute_water_level(
        sources, col("weight"), limit, budget, n_sources
    )
    target = least(limit, col("weight") * level)
    max_seats = _int_div(limit + block_tokens - 1, block_tokens)
    votes = when(target < limit, target / block_tokens).otherwise(max_seats)
    return sources.withColumns(
        {"target": target, "votes": votes, "max_seats": max_seats}
    )


def _order_blocks_for_sampling(
    sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Each source's blocks with the `turn` at which they are drawn. One that spans two epochs comes between them."""
    blocks = apportionment.explode_range(
        sources.filter("votes > 0"), col("max_seats"), "block"
    )
    lot = xxhash64(lit(seed), "party", "block")
    n_tiers = ceil(sqrt("max_seats"))
    first, last = (
        _int_div(col("block") * block_tokens + at, col("source_size"))
        for at in (0, block_tokens - 1)
    )
    tier = (first + last) * n_tiers + pmod(lot, n_tiers)
    return apportionment.with_offsets(
        blocks, ["party"], tier, [lot, "block"], lit(1), "turn"
    )


def _with_token_offsets(sized: DataFrame, seed: int) -> DataFrame:
    lot = xxhash64(lit(seed), "doc")
    tier = pmod(lot, ceil(sqrt("n_docs")))
    laid = apportionment.with_offsets(
        sized, ["party"], tier, [lot, "doc"], col("size"), "offset"
    )
    return laid.select("doc", "party", "size", "source_size", "target", "offset")
