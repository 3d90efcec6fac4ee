"""Shared operator parameters and the library's Spark session settings."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import Column, SparkSession

# Default k for index keys and for the canonical (strand-independent) k-mers used in analyses.
INDEX_K = 15
CANONICAL_K = 21

# A k-mer whose count reaches this multiple of the coverage is classified as a repeat.
REPEAT_FACTOR = 3

Value = TypeVar("Value")


@dataclass(frozen=True)
class CoverageBounds:
    """K-mer count thresholds for filtering out sequencing errors and repeats.

    A count passes the filter if ``min_list_size < count < 3 * coverage``.
    """

    coverage: int = 10
    min_list_size: int = 2

    @property
    def solid(self) -> int:
        """The minimum count at which a k-mer is not classified as a sequencing error."""
        return max(self.min_list_size + 1, 1)

    @property
    def repeat(self) -> int:
        """The minimum count at which a k-mer is classified as a repeat."""
        return REPEAT_FACTOR * self.coverage

    def keeps(self, count: Column) -> Column:
        return (count >= self.solid) & (count < self.repeat)


DEFAULT_BOUNDS = CoverageBounds()


@dataclass(frozen=True)
class Setting(Generic[Value]):
    """A library-specific Spark configuration entry."""

    name: str
    default: Value
    parse: Callable[[str], Value]

    def get(self, spark: SparkSession) -> Value:
        raw_value = spark.conf.get(self.name, None)
        return self.default if raw_value is None else self.parse(raw_value)


def _parse_boolean(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


# Whether a malformed input line fails the job instead of being skipped or quarantined.
STRICT = Setting("spark.strandloom.strict", False, _parse_boolean)

# Maximum measured, uncompressed size of a broadcast table. The effective threshold is capped at
# 1/64 of the driver heap.
BROADCAST_BYTES = Setting("spark.strandloom.broadcastBytes", 64 << 20, int)

# Maximum on-disk size of an input that is repartitioned solely to use all cores. K-mer data larger
# than this is packed into runs before shuffling.
SMALL_INPUT_BYTES = Setting("spark.strandloom.smallInputBytes", 256 << 20, int)

# Number of bases per task for large inputs. Each task sorts and groups its k-mers in memory.
BASES_PER_TASK = Setting("spark.strandloom.basesPerTask", 2_000_000, int)

# Approximate row count at which a key is considered hot and split into chunks of about this size.
HOT_KEY_ROWS = Setting("spark.strandloom.hotKeyRows", 100_000, int)

# Fraction of rows sampled up front to detect hot keys. Does not affect results.
PREVIEW_FRACTION = Setting("spark.strandloom.previewShare", 0.01, float)

# Maximum number of rows in a settings table, such as adapters or costs, to inline as plan literals.
# Larger tables raise an error and are never truncated.
MAX_PLAN_SETTINGS = Setting("spark.strandloom.maxPlanSettings", 10_000, int)
