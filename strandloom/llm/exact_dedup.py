"""Sort-based exact deduplication of texts, using only built-in Spark functions.

The normalised bytes are range-partitioned and each partition is sorted, spilling to disk if needed.
A row that differs from the previous one starts a new run of duplicates. Range boundaries use only
a text's prefix and hash, which keeps the boundary sample small; equality is always checked on all
bytes. A text with too many duplicates for one partition is salted into several parts, and the first
rows of those parts are compared in a second pass.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.llm.documents import row_struct, text_or_empty
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_PREFIX_BYTES = 16


def find_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = lambda text: text,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    In each group of rows with equal normalised text, exactly one is marked ``kept``, even if entire
    rows are duplicated: the one with the smallest or largest id, according to ``keep``. A null id
    is kept only if its group has no other id. Null and empty texts are equal. See ``documents`` for
    other edge cases.
    """
    runs = _sort_and_mark_runs(
        _with_sort_keys(_normalise_contents(docs, normalise)), keep
    )
    run_window = Window.partitionBy("lead", "hash", "part", "run")
    marked_df = materialize(
        runs.select(
            "doc_id",
            "lead",
            "hash",
            "part",
            "run",
            "opens",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("opens") & (F.col("part") > 0), F.col("content")).alias(
                "content"
            ),
        )
        .withColumn("keep_id", _id_to_keep(keep).over(run_window))
        .withColumn("group_size", F.count("*").over(run_window))
    ).df
    merged_window = Window.partitionBy("hash", "run")
    salted_run_starts = marked_df.where("opens AND part > 0").withColumnRenamed(
        "run", "part_run"
    )
    merged = _mark_run_starts(salted_run_starts, ["hash"], keep).select(
        "hash",
        "part",
        F.col("part_run").alias("run"),
        F.col("opens").alias("opens_all"),
        _id_to_keep(keep).over(merged_window).alias("keep_id_of_all"),
        F.sum("group_size").over(merged_window).alias("size_of_all"),
    )
    return lookup(
        marked_df.drop("content"), merged, ["hash", "part", "run"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id_of_all, keep_id) AS keep_id",
        "coalesce(size_of_all, group_size) AS group_size",
        "opens AND coalesce(opens_all, true) AS kept",
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = lambda text: text,
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as kept, with all their columns."""
    keyed_df = _with_sort_keys(_normalise_contents(docs, normalise, row_struct()))
    unsalted = _sort_and_mark_runs(keyed_df.where("part = 0"), keep).where("opens")
    salted = _sort_and_mark_runs(keyed_df.where("part > 0"), keep).where("opens")
    merged = _mark_run_starts(salted, ["hash"], keep).where("opens")
    return unsalted.select("row.*").union(merged.select("row.*"))


def _normalise_contents(
    docs: DataFrame, normalise: Normaliser, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        "doc_id",
        normalise(text_or_empty()).cast("binary").alias("content"),
        *extra_cols
    )


def _with_sort_keys(contents: DataFrame) -> DataFrame:
    """Add the sort keys. ``part`` is a salt starting at 1 for skewed texts, and 0 otherwise."""
    hashed = contents.withColumn("hash", F.xxhash64("content"))
    salt = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("n_parts")) + 1
    keys = {
        "lead": F.substring("content", 1, _PREFIX_BYTES),
        "part": F.zeroifnull(salt),
    }
    return hashed.join(
        F.broadcast(_find_skewed_hashes(hashed)), "hash", "left"
    ).withColumns(keys)


def _sort_and_mark_runs(keyed_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    keys = ["lead", "hash", "part"]
    return _mark_run_starts(keyed_df.repartitionByRange(*keys), keys, keep)


def _find_skewed_hashes(hashed: DataFrame) -> DataFrame:
    """Return ``(hash, n_parts)`` for texts whose rows fill more than half an average partition.

    The result has fewer than two rows per shuffle partition.
    """
    n_partitions = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(hashed.groupBy("hash").count(), total=F.sum("count"))
    rows_per_salt = max(1, (counts.metrics["total"] or 0) / (2 * n_partitions))
    skewed = counts.df.where(F.col("count") > rows_per_salt)
    return skewed.select(
        "hash", F.ceil(F.col("count") / rows_per_salt).alias("n_parts")
    )


def _mark_run_starts(df: DataFrame, keys: list[str], keep: KeepStrategy) -> DataFrame:
    """Number each ``run`` of equal contents and set ``opens`` on its first row, the one to keep."""
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep](
        "doc_id"
    )
    window = Window.partitionBy(*keys).orderBy("content", id_order)
    is_start = ~F.col("content").eqNullSafe(F.lag("content").over(window))
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("opens", is_start).withColumn(
        "run", F.count_if("opens").over(cumulative)
    )


def _id_to_keep(keep: KeepStrategy) -> Column:
    return F.min("doc_id") if keep == "smallest" else F.max("doc_id")
