"""Split validated input into accepted and quarantined rows.

Readers and conversions record validation errors in a ``reason`` column, which is null for valid
rows. Invalid rows stay in the DataFrame until `split_by_reason` separates them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelstitch.sources.store import Table, TableStore


class ValidationResult(NamedTuple):
    """The accepted rows, and the quarantined rows with their rejection ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame

    def keeping_quarantine(self, source: str, output_dir: str | None) -> DataFrame:
        """Write quarantined rows to the ``<source>_quarantine`` table and return accepted rows."""
        store = TableStore(self.quarantined.sparkSession, output_dir)
        store.commit(replace={Table(f"{source}_quarantine"): self.quarantined})
        return self.accepted


def split_by_reason(df: DataFrame, quarantine_cols: Sequence[str]) -> ValidationResult:
    """Split rows on ``reason``. Quarantined rows keep only `quarantine_cols` and ``reason``."""
    is_valid = col("reason").isNull()
    return ValidationResult(
        df.filter(is_valid).drop("reason"),
        df.filter(~is_valid).select(*quarantine_cols, "reason"),
    )
