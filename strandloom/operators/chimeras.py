"""Detect chimeric junctions, where a long read switches from one molecule to another.

No other read spans a chimeric junction. It differs from a coverage gap in that the overlaps that
reach it terminate even though both reads continue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.operators.joins import lookup
from strandloom.operators.long_reads import anchor_chains
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import materialize


def find_junctions(
    reads: DataFrame, k: int = CANONICAL_K, min_chain: int = 20, min_overhang: int = 150
) -> DataFrame:
    """Return ``(long_id, left_end, right_start)`` for each chimeric junction.

    Overlaps to the left of the junction end at ``left_end`` and those to the right start at
    ``right_start`` (both 1-based). Each side needs an overlap that terminates within
    ``min_overhang`` bases of the junction while both reads continue for at least that many bases.
    Overlaps shorter than ``min_overhang`` do not count as evidence, because overlaps between
    repeat copies also terminate early. ``reads`` must have one row per id.
    """
    by_start = Window.partitionBy("long_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Allow for a few bases past the junction matching by chance.
    is_new_interval = F.coalesce(F.col("start") > prev_max_stop - k // 2, F.lit(True))
    is_long = f"stop - start >= {min_overhang}"
    merged_intervals = (
        _overlap_spans(reads, k, min_chain, min_overhang)
        .withColumn("opens_part", is_new_interval)
        .withColumn("part", F.count_if("opens_part").over(by_start))
        .groupBy("long_id", "part")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.expr(
                f"min(start) FILTER (WHERE breaks_at_start AND {is_long}) AS first_break"
            ),
            F.expr(
                f"max(stop) FILTER (WHERE breaks_at_stop AND {is_long}) AS last_break"
            ),
        )
    )
    next_interval = F.lead(F.struct("start", "first_break")).over(by_start)
    return (
        merged_intervals.withColumn("following", next_interval)
        .where(f"stop - last_break < {min_overhang}")
        .where(f"following.first_break - following.start < {min_overhang}")
        .selectExpr("long_id", "stop AS left_end", "following.start + 1 AS right_start")
    )


def _overlap_spans(
    reads: DataFrame, k: int, min_chain: int, min_overhang: int
) -> DataFrame:
    """Return each overlap's 0-based ``[start, stop)`` on both reads, with breakpoint flags."""
    lengths = materialize(reads.selectExpr("long_id", "length(seq) AS size"))
    chain_ends = anchor_chains(reads, k, min_chain=min_chain).selectExpr(
        "src",
        "dst",
        "strand = '+' AS along",
        "chain[0] AS first",
        "element_at(chain, -1) AS last",
    )
    chains = materialize(chain_ends).df
    for end in ("src", "dst"):
        chains = lookup(
            chains, lengths.select(f"long_id AS {end}", f"size AS {end}_size"), end
        )
    spans_expr = f"""stack(2,
        src, first.p, last.p + {k}, breaks_first, breaks_last,
        dst,
        if(along, first.q, dst_size - last.q - {k}),
        if(along, last.q + {k}, dst_size - first.q),
        if(along, breaks_first, breaks_last),
        if(along, breaks_last, breaks_first))"""
    return chains.selectExpr(
        "*",
        f"least(first.p, first.q) >= {min_overhang} AS breaks_first",
        f"least(src_size - last.p, dst_size - last.q) >= {min_overhang + k} AS breaks_last",
    ).selectExpr(
        f"{spans_expr} AS (long_id, start, stop, breaks_at_start, breaks_at_stop)"
    )
