"""Row filters and column helpers whose null handling differs from the Spark built-ins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Predicate pushdown inlines a projected expression into every term of a filter. Spark does not
    push a filter below the generator that produces the column, so explode prevents this.
    """
    return df.withColumn(name, explode(array(expression)))


def filter_flag_and_drop(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep the rows whose flag column equals `value`, then drop that column."""
    return df.filter(col(column) == value).drop(column)


def reject_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true; rows where it is null are kept."""
    return df.filter(~is_true(condition))


def fill_sentinel(
    df: DataFrame, sources: Mapping[str, tuple[str, str]], sentinel: float = 0
) -> DataFrame:
    """Set each named column from its (primary, fallback) pair of columns.

    The fallback is used only where the primary equals the sentinel; a null primary stays null.
    """
    return df.withColumns(
        {
            name: when(col(primary) == sentinel, col(fallback)).otherwise(col(primary))
            for name, (primary, fallback) in sources.items()
        }
    )


def take_first_rows(df: DataFrame, order_column: str, n_rows: int) -> DataFrame:
    """Return the first `n_rows` rows by `order_column`; each task emits at most that many."""
    return df.orderBy(order_column).limit(n_rows)


def explode_labelled_rows(
    label: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator that explodes each row into one row per label, with that label's fields."""
    structs = [
        struct(
            lit(name).alias(label),
            *(value.alias(field) for field, value in fields.items())
        )
        for name, fields in rows.items()
    ]
    return inline(array(*structs))
