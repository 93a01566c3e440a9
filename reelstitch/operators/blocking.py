"""Generate candidate record pairs from shared blocking keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from reelstitch.operators.joins import many_to_many_join


def join_by_blocks(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return distinct (``probe``, ``found``) pairs of row structs that share a 64-bit ``block``.

    Every block is joined in full. Blocks that are skewed on either side are split across tasks.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("block", struct(*df.drop("block").columns).alias(name))

    pairs = many_to_many_join(
        pack_as_struct(probes, "probe"), pack_as_struct(index, "found"), ["block"]
    )
    return pairs.drop("block").distinct()
