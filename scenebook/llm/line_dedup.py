"""Incremental, reversible deduplication of lines that occur in many documents.

The index has three tables. Each insert or delete commits only its delta to them, as one new version:

- `references`: a change log of (line, document) pairs, with +1 for an insert and -1 for a delete;
- `counts`: the exact document count of each line, and its `keeper`, the largest id among those documents;
- `filters`: one cuckoo filter per shard, containing the lines that are frequent enough to be dropped.

Cleaning probes the filters first, so almost no infrequent lines are shuffled. Matches are verified against the counts.
Compaction writes a full snapshot of the three tables, so read cost scales with the corpus rather than its history.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    left,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scenebook.functions.columns import with_columns_once, bind_once
from scenebook.llm.cuckoo import CuckooFilter
from scenebook.llm.frames import ascii_lower, join_as_struct, document_key, share
from scenebook.operators.skew import first_row_per_key, salted_lookup_join
from scenebook.sinks.folders import Folder
from scenebook.sinks.scratch import Scratch, stage_result, write_table

WHITE_SPACE = " \t\n\v\f\r"
MAX_BROADCAST_BYTES = 64 << 20
RULES_FILE = "rules.json"
COMPACTED_MARKER = "_compacted"

TABLE_SCHEMAS = {
    "references": "line binary, doc_id long, change int",
    "counts": "line binary, n_docs long, keeper long",
    "filters": "shard int, cells binary",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines of at least `min_chars` code points are dropped once they occur in `min_docs` documents.

    A single task updates each shard's filter, so set `n_shards` to keep a shard below about ten million such lines.
    """

    min_chars: int = 40
    min_docs: int = 5
    n_shards: int = 256


class LineIndex:
    """A versioned index of the lines in a corpus, stored under `path`. Supports only one writer at a time.

    Lines are split on `\\n` and compared after stripping ASCII whitespace and lowercasing A to Z. Rows with the same
    `doc_id` count as one document, and a null id sorts first.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: LineDedupConfig = LineDedupConfig()
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = rules
        if not self._folder.has(RULES_FILE):
            self._folder.write_text(RULES_FILE, json.dumps(asdict(rules)))
        elif (
            stored := LineDedupConfig(**json.loads(self._folder.read_text(RULES_FILE)))
        ) != rules:
            raise ValueError(f"The index in {path} was built with {stored}")

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of `docs` to the index. Inserts are idempotent; to replace a document, delete it first."""
        new_refs = self._lines(docs).select("line", "doc.doc_id").distinct()
        if self._folder.latest_version() >= 0:
            new_refs = new_refs.subtract(self.references())
        with self._folder.drafting_next_version() as draft:
            new_refs = write_table(
                new_refs.withColumn("change", lit(1)), f"{draft.path}/references"
            )
            increments = new_refs.groupBy("line").agg(
                count("*").alias("gain"), F.max("doc_id").alias("newest")
            )
            previous_count = coalesce("n_docs", lit(0))
            changes = increments.join(self.counts(), "line", "left").select(
                "line",
                (previous_count + col("gain")).alias("n_docs"),
                greatest("keeper", "newest").alias("keeper"),
                previous_count.alias("n_docs_before"),
            )
            self._record(changes, draft)

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by `doc_id`, as if they were never inserted. Unknown ids are ignored."""
        ids = docs.select(
            struct(col("doc_id").cast("bigint").alias("doc_id")).alias("doc")
        ).distinct()
        refs = self.references().withColumn("doc", struct("doc_id"))
        with self._folder.drafting_next_version() as draft, Scratch(
            self._spark
        ) as scratch:
            refs = scratch.stage(
                refs.join(ids.withColumn("change", lit(-1)), "doc", "left").drop("doc")
            )
            is_retained = col("change").isNull()
            write_table(refs.filter(~is_retained), f"{draft.path}/references")
            counts = refs.groupBy("line").agg(
                count_if(is_retained).alias("n_docs"),
                F.max(when(is_retained, col("doc_id"))).alias("keeper"),
                count("*").alias("n_docs_before"),
            )
            self._record(counts.filter(col("n_docs") < col("n_docs_before")), draft)

    def compact(self) -> None:
        """Commit a full snapshot of the index as a new version. Earlier versions are retained for time travel."""
        with self._folder.drafting_next_version() as draft:
            write_table(
                self.references().withColumn("change", lit(1)),
                f"{draft.path}/references",
            )
            write_table(self.counts(), f"{draft.path}/counts")
            write_table(self.filters(), f"{draft.path}/filters")
            draft.write_text(COMPACTED_MARKER, "")

    def references(self) -> DataFrame:
        """Return one row for each `line` digest and each `doc_id` that contains it."""
        net_changes = (
            self._history("references")
            .groupBy("line", "doc_id")
            .agg(F.sum("change").alias("change"))
        )
        return net_changes.filter("change > 0").drop("change")

    def counts(self, version: int | None = None) -> DataFrame:
        """Return `n_docs` and `keeper` for each `line` digest as of `version` (default: latest)."""
        return self._newest("counts", "line", version).filter("n_docs > 0")

    def filters(self, version: int | None = None) -> DataFrame:
        """Return the serialized cuckoo filter (`cells`) of each `shard` that has ever had a frequent line."""
        return self._newest("filters", "shard", version)

    def clean(
        self,
        docs: DataFrame,
        version: int | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Drop frequent lines from each `text`, except in their `keeper` document, as of `version` (default: latest).

        Adds `n_lines` (before dropping), `n_dropped` and `dropped_lines` (zero-based). A null or empty text counts as
        one empty line and is left unchanged. To restore lines after a delete, clean the original texts again.
        """
        frequent_lines = (
            self.counts(version)
            .filter(self._is_frequent("n_docs"))
            .select("line", "keeper")
        )
        with Scratch(self._spark) as scratch:
            candidates = self._lines(docs).filter(
                self._passes_filter(version, max_broadcast_bytes)
            )
            candidates, n_candidates = scratch.stage_and_sum(candidates, lit(1))
            matches = salted_lookup_join(
                candidates, frequent_lines, ["line"], "doc", "inner", n_candidates
            )
            duplicates = matches.filter(~col("doc.doc_id").eqNullSafe(col("keeper")))
            lines_to_drop = stage_result(
                duplicates.groupBy("doc").agg(
                    sort_array(collect_set("number")).alias("numbers")
                )
            )

        joined, struct_name = join_as_struct(docs, document_key(), lines_to_drop)
        dropped = coalesce(col(struct_name)["numbers"], array().cast("array<int>"))

        def rebuild_text(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), F.size(lines) - 1), dropped
            )
            return array_join(
                transform(retained_indices, lambda index: lines[index]), "\n"
            )

        n_newlines = octet_length("text") - octet_length(
            replace("text", lit("\n"), lit(""))
        )
        return joined.withColumns(
            {
                "n_lines": coalesce(n_newlines, lit(0)).cast("bigint") + 1,
                "n_dropped": F.size(dropped).cast("bigint"),
                "dropped_lines": dropped,
                "text": when(
                    F.size(dropped) > 0, bind_once(split("text", "\n"), rebuild_text)
                ).otherwise(col("text")),
            }
        ).drop(struct_name)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the `doc`, line `number` and 128-bit digest of every line that meets the minimum length."""
        lines = docs.select(document_key().alias("doc"), "text").select(
            "doc", posexplode(split("text", "\n")).alias("number", "content")
        )
        stripped = btrim("content", lit(WHITE_SPACE))
        eligible_lines = lines.withColumn("content", stripped).filter(
            length("content") >= self._rules.min_chars
        )
        digest = unhex(left(sha2(ascii_lower(col("content")), 256), lit(32)))
        return with_columns_once(eligible_lines, line=digest).drop("content")

    def _is_frequent(self, count_col: str) -> Column:
        return col(count_col) >= self._rules.min_docs

    def _shard(self) -> Column:
        return pmod(F.hash("line"), lit(self._rules.n_shards)).alias("shard")

    def _versions(self, as_of: int | None) -> range:
        """Return the versions needed to read `as_of` (default: latest), starting at the last compaction."""
        last = self._folder.latest_version() if as_of is None else as_of
        compacted = (
            n
            for n in range(last, 0, -1)
            if self._folder.has(f"{Folder.version_name(n)}/{COMPACTED_MARKER}")
        )
        return range(next(compacted, 0), last + 1)

    def _history(self, table: str, as_of: int | None = None) -> DataFrame:
        """Read a table's versions from the last compaction onward. `origin` is the file path and sorts by version."""
        paths = [
            f"{self._folder.path}/{Folder.version_name(version)}/{table}"
            for version in self._versions(as_of)
        ]
        if not paths:
            return self._spark.createDataFrame(
                [], f"{TABLE_SCHEMAS[table]}, origin string"
            ).limit(0)
        return (
            self._spark.read.schema(TABLE_SCHEMAS[table])
            .parquet(*paths)
            .withColumn("origin", col("_metadata.file_path"))
        )

    def _newest(self, table: str, key: str, version: int | None) -> DataFrame:
        history = self._history(table, version)
        return (
            first_row_per_key(history, [key], [desc("origin")])
            if len(self._versions(version)) > 1
            else history
        ).drop("origin")

    def _record(self, changes: DataFrame, draft: Folder) -> None:
        """Write the changed counts and update the filters for lines that crossed the frequency threshold."""
        changes = write_table(changes, f"{draft.path}/counts")
        entry_cols = (
            self._shard(),
            xxhash64("line").alias("hash"),
            self._is_frequent("n_docs").alias("member"),
        )
        edits = changes.filter(
            self._is_frequent("n_docs") != self._is_frequent("n_docs_before")
        ).select(*entry_cols)
        with Scratch(self._spark) as scratch:
            by_shard = edits.groupBy("shard").cogroup(self.filters().groupBy("shard"))
            overflowed = col("cells").isNull()
            filters, n_overflowed = scratch.stage_and_sum(
                by_shard.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"]),
                overflowed,
            )
            if n_overflowed:
                counts = (
                    self.counts()
                    .join(changes, "line", "left_anti")
                    .unionByName(changes.drop("n_docs_before"))
                )
                members = (
                    counts.select(*entry_cols)
                    .filter("member")
                    .join(filters.filter(overflowed), "shard", "left_semi")
                )
                rebuilt = members.groupBy("shard").applyInArrow(
                    _build_filter, TABLE_SCHEMAS["filters"]
                )
                filters = filters.filter(~overflowed).unionByName(rebuilt)
            write_table(filters, f"{draft.path}/filters")

    def _passes_filter(self, version: int | None, max_bytes: int) -> Column:
        """Build a predicate that rejects most infrequent lines. Shards beyond the `max_bytes` budget are unfiltered."""
        filters = self.filters(version)
        sizes = sorted(filters.select(length("cells"), "shard").collect())
        n_within_budget = int(
            np.searchsorted(
                np.cumsum([size for size, _ in sizes]), max_bytes, side="right"
            )
        )
        unfiltered_shards = [shard for _, shard in sizes[n_within_budget:]]
        filter_rows = filters.filter(~col("shard").isin(unfiltered_shards)).collect()
        broadcast_filters = share(
            self._spark, {shard: CuckooFilter(cells) for shard, cells in filter_rows}
        )

        @arrow_udf("boolean")
        def might_be_frequent(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for shards, hashes in batches:
                yield pa.array(
                    _probe_filters(
                        broadcast_filters.value,
                        shards.to_numpy(),
                        hashes.to_numpy(),
                        unfiltered_shards,
                    )
                )

        return might_be_frequent(self._shard(), xxhash64("line"))


def _probe_filters(
    filters: dict[int, CuckooFilter],
    shards: np.ndarray,
    hashes: np.ndarray,
    unfiltered_shards: list,
) -> np.ndarray:
    is_candidate = np.isin(shards, unfiltered_shards)
    for shard in filters.keys() & set(shards.tolist()):
        row_indices = np.flatnonzero(shards == shard)
        is_candidate[row_indices] = filters[shard].contains(hashes[row_indices])
    return is_candidate


def _build_filter(members: pa.Table) -> pa.Table:
    cells = CuckooFilter.of(members["hash"].to_numpy()).to_bytes()
    return pa.table(
        {"shard": members["shard"][:1], "cells": pa.array([cells], pa.binary())}
    )


def _update_filter(edits: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply `edits` to a shard's filter. Return no rows if there are no edits, and null `cells` on overflow."""
    if not len(edits):
        return stored.slice(0, 0)
    if not len(stored):
        return _build_filter(edits)
    hashes = edits["hash"].to_numpy()
    is_member = edits["member"].to_numpy()
    cuckoo_filter = CuckooFilter(stored["cells"][0].as_py())
    cuckoo_filter.delete(hashes[~is_member])
    cells = (
        cuckoo_filter.to_bytes() if cuckoo_filter.insert(hashes[is_member]) else None
    )
    return pa.table({"shard": stored["shard"], "cells": pa.array([cells], pa.binary())})
