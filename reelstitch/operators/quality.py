"""Data profiling and quality checks that report problems without modifying the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from reelstitch.functions.casts import decimal_number
from reelstitch.operators.joins import lookup_join
from reelstitch.operators.ordering import scan_in_order, sum_preceding
from reelstitch.operators.tables import explode_labelled_rows, reject_rows
from reelstitch.workspace import materialize


def find_out_of_domain_rows(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the rows whose value is null or not in `allowed`."""
    return reject_rows(df, col(column).isin(*allowed))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value, including null, and rank by frequency; ties share a rank."""
    counts = materialize(df.groupBy(*columns).agg(F.count("*").alias("n_rows")))
    frequencies = counts.groupBy("n_rows").count().withColumn("rarity", -col("n_rows"))
    cumulative = scan_in_order(
        frequencies, ["rarity"], n_commoner=sum_preceding(col("count"))
    )
    ranks = cumulative.select("n_rows", (col("n_commoner") + 1).alias("frequency_rank"))
    return lookup_join(counts, ranks, ["n_rows"])


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, exact distinct count and numeric range.

    The input is read once. Values are counted first, so each distinct value is parsed only once.
    """
    values = {name: {"value": col(name).cast("string")} for name in columns}
    unpivoted = df.select(explode_labelled_rows("column_name", values))
    counts = unpivoted.groupBy("column_name", "value").count()
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    value = col("value")
    number = col("number")
    count = col("count")
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("number", decimal_number(value))
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.sum(when(number.isNotNull(), count).otherwise(0)).alias("n_numeric"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return each key column's duplicate values, with their total and distinct row counts.

    Rows are compared by a hash of every column except `order_column`, to avoid shuffling long text.
    """
    # Adding zero normalizes -0.0 to 0.0, so both serialize identically.
    compared_columns = [
        (col(name) + 0.0).alias(name) if data_type == "double" else col(name)
        for name, data_type in df.dtypes
        if name != order_column
    ]
    key_values = {key: {"key_value": col(key).cast("string")} for key in keys}
    return (
        df.withColumn("_digest", unhex(sha2(to_json(struct(*compared_columns)), 256)))
        .select(order_column, "_digest", explode_labelled_rows("key_name", key_values))
        .dropna(subset=["key_value"])
        .groupBy("key_name", "key_value")
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("_digest").alias("n_versions"),
            F.min(order_column).alias(f"first_{order_column}"),
        )
        .filter(col("n_rows") > 1)
    )
