"""An exact similarity join on strings within an edit distance of 1.

Each string is split into segments, and each segment is masked in turn to produce a signature. A
single edit affects only one segment, so strings one edit apart share a signature. Unrelated strings
almost never do, because each signature still covers all the other segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from reelstitch.operators.joins import many_to_many_join

N_SEGMENTS = 8


def with_edit_signatures(
    df: DataFrame, text_col: str, output_col: str, probing: bool
) -> DataFrame:
    """Explode each row with non-null text into one row per signature.

    Set `probing` on one side of the join to also segment its strings as if they were one character
    shorter or longer.
    """
    length = F.length(text_col)
    target_length = col("_cut_length")
    segment = col("_segment")
    target_lengths = sequence(length - 1, length + 1) if probing else array(length)
    prefix = F.left(text_col, floor(target_length * segment / N_SEGMENTS))
    suffix = F.right(
        text_col, target_length - floor(target_length * (segment + 1) / N_SEGMENTS)
    )
    return (
        df.filter(col(text_col).isNotNull())
        .withColumn("_cut_length", explode(target_lengths))
        .withColumn("_segment", explode(lit(list(range(N_SEGMENTS)))))
        .withColumn(output_col, xxhash64(target_length, prefix, suffix))
        .drop("_cut_length", "_segment")
    )


def join_within_one_edit(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return distinct row pairs with equal `on` keys and an edit ``distance`` of 0 or 1.

    The inputs must not share column names other than the join keys. Deduplicate identical strings
    first to avoid join fan-out.
    """
    probes = with_edit_signatures(left, left_col, "_signature", probing=True)
    index = with_edit_signatures(right, right_col, "_signature", probing=False)
    candidates = many_to_many_join(index, probes, ["_signature", *on])
    with_distance = candidates.withColumn(
        "distance", levenshtein(left_col, right_col, 1)
    )
    return with_distance.filter(col("distance") >= 0).drop("_signature").distinct()
