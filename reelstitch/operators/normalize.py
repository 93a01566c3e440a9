"""DataFrame operators that replace text columns with typed columns of the same name.

The free-text operators first extract a short token from the text and then parse that token, so a
long value is scanned only once.
"""

import operator
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    struct,
    when,
)

from reelstitch.functions import dates, durations, money
from reelstitch.operators.tables import (
    explode_labelled_rows,
    with_column_evaluated_once,
)


def normalize_money(
    table: DataFrame, column: str, strip_citations: bool = False
) -> DataFrame:
    """Parse text as dollars: the first amount, or the last bound of a range; null if absent."""
    text = money.collapse_money_ranges(col(column))
    if strip_citations:
        text = money.strip_citations(text)
    tokens = table.withColumn(column, money.extract_money_token(text))
    return tokens.withColumn(column, money.parse_money_token(col(column)))


def normalize_dates(
    table: DataFrame, column: str, form_column: str | None = None
) -> DataFrame:
    """Parse the first date in the text, optionally recording its format in `form_column`."""
    token = col(column)
    results = {column: dates.parse_date_token(token)}
    if form_column:
        results[form_column] = dates.detect_date_format(token)
    return table.withColumn(column, dates.extract_date_token(col(column))).withColumns(
        results
    )


def normalize_durations(table: DataFrame, column: str) -> DataFrame:
    """Parse text as minutes; text without a duration becomes 0 and null stays null."""
    tokens = table.withColumn(column, durations.extract_duration_token(col(column)))
    return tokens.withColumn(column, durations.parse_duration_token(col(column)))


@dataclass(frozen=True)
class StrictCasts:
    """Casts that reject rows with invalid values instead of silently producing nulls.

    Each converter returns null for invalid text. Null input is valid unless the column is required.
    """

    converters: Mapping[str, Callable[[Column], Column]]
    required: Collection[str] = ()

    def _attempted(self, table: DataFrame) -> DataFrame:
        """Add the converted values as a ``_typed`` struct alongside the raw columns."""
        values = (
            convert(col(name)).alias(name) for name, convert in self.converters.items()
        )
        return with_column_evaluated_once(table, "_typed", struct(*values))

    def _fails(self, name: str) -> Column:
        cast_is_null = col(f"_typed.{name}").isNull()
        return (
            cast_is_null
            if name in self.required
            else col(name).isNotNull() & cast_is_null
        )

    def _with_reason(self, table: DataFrame) -> DataFrame:
        failed = {name: self._fails(name) for name in self.converters}
        message = concat_ws(
            " ", lit("cannot convert"), *(when(failed[n], n) for n in failed)
        )
        reason = when(reduce(operator.or_, failed.values()), message)
        if "reason" in table.columns:
            reason = coalesce("reason", reason)
        return self._attempted(table).withColumn("reason", reason)

    def convert(self, table: DataFrame) -> DataFrame:
        """Cast every row, listing any failed columns in ``reason`` unless it is already set."""
        typed_columns = {name: col(f"_typed.{name}") for name in self.converters}
        return self._with_reason(table).withColumns(typed_columns).drop("_typed")

    def accepted(self, table: DataFrame, stop_on_failure: bool = False) -> DataFrame:
        """Cast and return the valid rows. With `stop_on_failure`, an invalid row fails the job."""
        reason = col("reason")
        if stop_on_failure:
            # Raise inside the filter so the check runs even if no cast column is read downstream.
            reason = when(reason.isNotNull(), raise_error(reason))
        return self.convert(table).filter(reason.isNull()).drop("reason")

    def rejected(self, table: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values and rejection ``reason``."""
        return self._with_reason(table).drop("_typed").dropna(subset=["reason"])

    def failures(self, table: DataFrame) -> DataFrame:
        """Return one row per failed cast, adding ``column_name``, ``raw_value`` and ``reason``."""
        checks = {
            name: {"raw_value": col(name), "_fails": self._fails(name)}
            for name in self.converters
        }
        reason = when(col("raw_value").isNull(), "missing").otherwise("unreadable")
        checked = self._attempted(table).select(
            "*", explode_labelled_rows("column_name", checks)
        )
        return (
            checked.filter("_fails")
            .drop("_fails", "_typed")
            .withColumn("reason", reason)
        )
