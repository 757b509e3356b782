"""Deduplication of versioned records to one row per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.operators.skew import in_one_shuffle


@dataclass(frozen=True)
class Precedence:
    """Defines the latest version of a key: the maximum by the `first` columns, then by all others in order.

    Nulls sort lowest. Every column is compared, so the result does not depend on arrival order or batching.
    The latest version is computed as an aggregate, so hot keys are reduced before the shuffle.
    """

    key: str
    first: tuple[str, ...]

    def winners(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Return the latest row for each key.

        Large inputs are sorted in `num_partitions` partitions, or as many as needed if it is not set.
        """
        max_version = F.max(self._version(df)).alias("winner")
        latest = in_one_shuffle(
            df,
            self.key,
            lambda subset: subset.groupBy(self.key).agg(max_version),
            num_partitions,
        )
        return latest.select(self.key, "winner.*").select(*df.columns)

    def side_by_side(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return each key's latest version in each input as the structs `old` and `new`, null if absent.

        The structs compare in precedence order, so the greater one is the latest across both inputs.
        """
        version = self._version(old)
        return (
            old.select(self.key, version.alias("old"))
            .unionByName(
                new.select(self.key, version.alias("new")), allowMissingColumns=True
            )
            .groupBy(self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        )

    def _version(self, df: DataFrame) -> Column:
        tiebreak_cols = [
            column for column in df.columns if column not in (self.key, *self.first)
        ]
        return F.struct(*self.first, *tiebreak_cols)
