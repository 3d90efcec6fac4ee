"""Co-locate the rows of each k-mer in one partition, sizing partitions by input base count.

Spark sizes tasks by file bytes, but each input byte expands into several k-mer rows. Those tasks
would spill to disk while sorting, on both sides of a shuffle many times the size of the reads.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.kmers import Mode
from strandloom.operators.kmers import kmer_windows
from strandloom.operators.runs import FrequencyLimit, pack_runs, unpack_runs
from strandloom.settings import BASES_PER_TASK, SMALL_INPUT_BYTES
from strandloom.sources.scratch import materialize, task_count

_KMER_ROW_BYTES = 32

# Multipliers on bases per task, for tasks that hold only packed runs or only pair-level results.
_RUN_TASK_FACTOR = 16
_PAIR_TASK_FACTOR = 4

# K-mers that occur more often than this in a block are not worth prefiltering and are always kept.
_FREQUENT_WINDOWS = 32


@dataclass(frozen=True)
class Gathering:
    """Partitioning plan for the k-mers of ``reads``; ``tasks`` is 0 if a plain shuffle suffices."""

    reads: DataFrame
    tasks: int

    @classmethod
    def plan(cls, reads: DataFrame) -> "Gathering":
        spark = reads.sparkSession
        lengths = reads.selectExpr(
            "spark_partition_id() AS part", "octet_length(seq) AS bases"
        )
        partition_sizes = lengths.groupBy("part").agg(F.sum("bases").alias("bases"))
        n_bases, max_bases = partition_sizes.agg(
            F.sum("bases"), F.max("bases")
        ).collect()[0]
        if (n_bases or 0) * _KMER_ROW_BYTES <= SMALL_INPUT_BYTES.get(spark):
            return cls(reads, 0)
        bases_per_task = BASES_PER_TASK.get(spark)
        if max_bases > _RUN_TASK_FACTOR * bases_per_task:
            reads = reads.repartition(
                task_count(reads, n_bases, _RUN_TASK_FACTOR * bases_per_task)
            )
        return cls(reads, task_count(reads, n_bases, bases_per_task))

    @property
    def ordered_reads(self) -> DataFrame:
        """The reads sorted within partitions, so task retries distribute rows deterministically."""
        return self.reads.sortWithinPartitions(*self.reads.columns)

    def gather(
        self,
        df: DataFrame,
        k: int,
        mode: Mode,
        limit: FrequencyLimit | None = None,
        apart: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``copies`` to k-mer rows and, if planned, co-locate them by k-mer and ``apart``."""
        if not self.tasks:
            return df.withColumn("copies", F.lit(1))
        return unpack_runs(self.place(pack_runs(df, k, mode, limit), apart), k, mode)

    def place(self, runs: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
        """Repartition ``runs`` by ``bucket``, a hash of the minimizer and the ``apart`` columns."""
        n_tasks = self.tasks or runs.sparkSession.sparkContext.defaultParallelism
        bucket = F.pmod(F.hash("minimizer", *apart), F.lit(n_tasks))
        return (
            runs.withColumn("bucket", bucket)
            .drop("minimizer")
            .repartitionById(n_tasks, "bucket")
        )

    def by(self, *keys: str | Column) -> list:
        """Return partition-local grouping keys. Groups are complete if ``kmer`` is a key."""
        return [*keys, "bucket"] if self.tasks else list(keys)

    def regroup(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition read- or pair-level results into enough tasks to aggregate by ``keys``."""
        return df.repartition(task_count(df, self.tasks, _PAIR_TASK_FACTOR), *keys)

    def likely_windows(self, targets: DataFrame, k: int) -> DataFrame:
        """Materialize the read windows whose ``kmer`` is in ``targets`` or is frequent."""
        windows = kmer_windows(self.ordered_reads, k).drop("mirror")
        df = windows.unionByName(
            targets.selectExpr("kmer", "-1 AS pos"), allowMissingColumns=True
        )
        partitioned = self.gather(
            df, k, "exact", FrequencyLimit(_FREQUENT_WINDOWS, scatter=True)
        )
        keep = F.expr("bool_or(pos < 0 OR copies != 1)").over(
            Window.partitionBy(self.by("kmer"))
        )
        candidates = partitioned.withColumn("likely", keep).where("likely AND pos >= 0")
        return materialize(candidates.select(windows.columns)).df
