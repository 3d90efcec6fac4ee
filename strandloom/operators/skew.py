"""Detect hot keys before a shuffle and salt them across multiple tasks.

Hot keys are detected by counting a small sample of the rows. The sample only affects partitioning:
every row is processed, and the results do not depend on which rows are sampled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.settings import HOT_KEY_ROWS, PREVIEW_FRACTION
from strandloom.sources.scratch import Stored, materialize

# Cap the hot key table (12 bytes per key) so it is safe to broadcast. Any key beyond the cap
# accounts for less than 1/200,000 of the rows and is shuffled without salting.
_MAX_HOT_KEYS = 200_000
_MAX_SALTS = 1 << 16


@dataclass(frozen=True)
class Expansion:
    """A ``source`` DataFrame and the ``step`` that expands it, for example from reads to k-mers.

    Keeping them separate lets ``preview`` sample the source first instead of expanding all of it.
    """

    source: DataFrame
    step: Callable[[DataFrame], DataFrame] = lambda df: df

    def rows(self) -> DataFrame:
        return self.step(self.source)

    def preview(self, fraction: float) -> DataFrame:
        return self.step(self.source.sample(fraction, seed=1))


@dataclass(frozen=True)
class Salting:
    """A salting plan with the number of salt buckets for each hot key."""

    keys: Sequence[str]
    hot: Stored

    @classmethod
    def plan(cls, expansion: Expansion, keys: Sequence[str]) -> "Salting":
        spark = expansion.source.sparkSession
        fraction = PREVIEW_FRACTION.get(spark)
        key_counts = expansion.preview(fraction).groupBy(_hash_keys(keys)).count()
        n_buckets = F.ceil(F.col("count") / (fraction * HOT_KEY_ROWS.get(spark)))
        hot_keys = (
            key_counts.where(n_buckets > 1)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        n_salts = F.least(n_buckets, F.lit(_MAX_SALTS)).cast("int").alias("salts")
        return cls(keys, materialize(hot_keys.select("key_hash", n_salts)))

    def split(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column: 0 for regular keys, and one of several values for hot keys.

        The salt is derived from the input partition id. This spreads even identical rows, and a
        retried task routes its rows to the same partitions as the failed attempt.
        """
        return self._with_salt(df, F.pmod(F.spark_partition_id(), F.col("salts")))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``salt`` that ``split`` can assign to its key."""
        return self._with_salt(df, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with regular keys and the rows with hot keys as two DataFrames."""
        if not self.hot.rows:
            return df, df.limit(0)
        hashed = df.select("*", _hash_keys(self.keys))
        hot_keys = F.broadcast(self.hot.df)
        return tuple(
            hashed.join(hot_keys, "key_hash", how).drop("key_hash")
            for how in ("anti", "semi")
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.select("*", _hash_keys(self.keys))
        with_salt_counts = hashed.join(
            F.broadcast(self.hot.df), "key_hash", "left"
        ).fillna({"salts": 1})
        return with_salt_counts.withColumn("salt", salt).drop("key_hash", "salts")


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns to a fixed size; a collision only causes an extra key to be salted."""
    return F.xxhash64(*keys).alias("key_hash")
