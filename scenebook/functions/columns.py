"""General-purpose column helpers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projection's expressions into every filter that references them. Spark does not
    inline generator output, so the columns are emitted by a single-row generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a higher-order function."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the 1-based position of `value` in `values`."""
    return array_position(lit(list(values)), value)


def value_at(values: Sequence[str], position: Column) -> Column:
    """Return the element of `values` at the 1-based `position`. Inverse of `position_in`."""
    return get(lit(list(values)), position.cast("int") - 1)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))
