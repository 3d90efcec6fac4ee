"""Track sequencing saturation: new keys and index growth per sequencing day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom.functions.scalars import utc_day
from strandloom.settings import DEFAULT_BOUNDS, INDEX_K, CoverageBounds
from strandloom.sources.keyed_table import KeyedTable
from strandloom.streaming.key_state import update_key_state
from strandloom.streaming.runner import start_merging

_SCHEMA = (
    "run_day DATE, n_new BIGINT, n_entered BIGINT, n_left BIGINT, index_size BIGINT"
)
_MILESTONES = ("n_new", "n_entered", "n_left")


def table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily table of new keys, index additions and removals, and closing index size."""
    return KeyedTable(spark, f"{path}/days", _SCHEMA, ("run_day",))


def start(
    reads: DataFrame,
    path: str,
    k: int = INDEX_K,
    bounds: CoverageBounds = DEFAULT_BOUNDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that updates the daily saturation table.

    Each key's state holds the dates of its earliest rows. Late-arriving data can move a key's
    milestones to earlier days, in which case they are subtracted from the old days' counts and
    added to the new ones.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_updates = update_key_state(batch_df, k, "run_day", bounds, path, batch_id)
        report_table = table(batch_df.sparkSession, path)
        index_size = F.sum(F.col("n_entered") - F.col("n_left")).over(
            Window.orderBy("run_day")
        )
        daily_counts = (
            _milestone_deltas(key_updates, bounds)
            .unionByName(report_table.read(batch_id - 1), allowMissingColumns=True)
            .unionByName(batch_df.select("run_day"), allowMissingColumns=True)
            .groupBy("run_day")
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _MILESTONES))
        )
        report_table.commit(batch_id, daily_counts.withColumn("index_size", index_size))

    dated_reads = reads.where("seq IS NOT NULL AND sequenced_at IS NOT NULL").select(
        "seq", utc_day("sequenced_at").alias("run_day")
    )
    return start_merging(dated_reads, merge_batch, path, every)


def _milestone_deltas(key_updates: DataFrame, bounds: CoverageBounds) -> DataFrame:
    """For each key and milestone, emit -1 for its previous day and +1 for its current day."""
    thresholds = (1, min(bounds.solid, bounds.repeat), bounds.repeat)
    stack_rows = [
        f"{milestone}, get({state_col}, {threshold - 1}), {sign}L"
        for milestone, threshold in enumerate(thresholds)
        for state_col, sign in (("before", -1), ("after", 1))
    ]
    delta_exprs = (
        f"if(milestone = {n}, sign, 0) AS {name}" for n, name in enumerate(_MILESTONES)
    )
    return (
        key_updates.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (milestone, run_day, sign)"
        )
        .where("run_day IS NOT NULL")
        .selectExpr("run_day", *delta_exprs)
    )
