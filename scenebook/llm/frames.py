"""Column expressions and join helpers shared by the corpus operators."""

import json
import pickle
import string
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scenebook.functions.columns import unique_column_name
from scenebook.llm.batches import CHUNK_BYTES, chunk_slices

WHITE_SPACE = r"\x20\x09-\x0D"
HASHED_ROWS_PER_TASK = 250_000

Batches = Iterator[pa.RecordBatch]
Fields = Mapping[str, pa.Array | np.ndarray | list]


def sanitized_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so any library can read the text."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null text."""
    return regexp_count(coalesce(text, lit("")), lit(f"[^{WHITE_SPACE}]+")).cast(
        "bigint"
    )


def document_key() -> Column:
    """Return a composite key that sorts by id and identifies a document even if ids are null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def constant_array(values: Sequence[int] | np.ndarray) -> Column:
    """Build an array literal with one `lit` call instead of one per element."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


class _PickledWithCode:
    """A wrapper that unpickles to the wrapped value, even if the value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or table of bounded size. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def arrow_type(schema: str) -> pa.StructType:
    return to_arrow_type(StructType.fromDDL(schema))


def to_struct_array(fields: Fields, kind: pa.StructType) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(fields[field.name], field.type) for field in kind], fields=list(kind)
    )


def unpack(rows: DataFrame, packed: str) -> DataFrame:
    """Flatten the struct column `packed` into top-level columns, replacing any columns with the same names."""
    return (
        rows.drop(*rows.schema[packed].dataType.names)
        .select("*", f"{packed}.*")
        .drop(packed)
    )


def hash_join(rows: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Left-join staged `results`, which must be unique on `key`, without sorting the wide `rows`.

    A task's hash table cannot spill, so `results` is counted and both sides get more partitions if needed.
    """
    n_partitions = -(-results.count() // HASHED_ROWS_PER_TASK)
    if n_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(n_partitions, key)
        results = results.repartition(n_partitions, key)
    return rows.join(results.hint("shuffle_hash"), key, "left")


def join_as_struct(
    rows: DataFrame, key: Column, results: DataFrame, broadcast: bool = False
) -> tuple[DataFrame, str]:
    """Left-join `results` as one struct column, and return the joined DataFrame and that column's name.

    The first column of `results` must be a unique join key. `rows` is never sorted, nor shuffled if `broadcast` is set.
    """
    key_col = unique_column_name("_key", rows)
    result_col = unique_column_name("_result", rows)
    lookup_key, *value_cols = results.columns
    lookup = results.select(
        col(lookup_key).alias(key_col), struct(*value_cols).alias(result_col)
    )
    keyed = rows.withColumn(key_col, key)
    joined = (
        keyed.join(F.broadcast(lookup), key_col, "left")
        if broadcast
        else hash_join(keyed, lookup, key_col)
    )
    return joined.drop(key_col), result_col


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Fields],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`. `compute` receives one Arrow array per input, in chunks sized by the first input."""
    struct_type = arrow_type(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0), chunk_bytes):
                yield to_struct_array(compute(*batch[chunk].flatten()), struct_type)

    # Prevent Spark from evaluating the UDF again for a filter on one of its output columns.
    nondeterministic_udf = process_batches.asNondeterministic()
    result_col = unique_column_name("_result", rows)
    arguments = struct(*(column.alias(f"input{i}") for i, column in enumerate(inputs)))
    return unpack(
        rows.withColumn(result_col, nondeterministic_udf(arguments)), result_col
    )


def map_chunks(
    rows: DataFrame,
    sizing_col: str,
    compute: Callable[[pa.RecordBatch], Fields],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows, sized by the bytes in `sizing_col`, to any number of rows matching `schema`."""
    struct_type = arrow_type(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_slices(batch[sizing_col], chunk_bytes):
                yield pa.RecordBatch.from_struct_array(
                    to_struct_array(compute(batch[chunk]), struct_type)
                )

    return rows.mapInArrow(process_batches, schema)
