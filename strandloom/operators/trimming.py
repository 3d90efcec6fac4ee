"""Trim adapters, low-quality ends and poly-A tails from reads. No shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.functions.scalars import prevent_inlining
from strandloom.functions.sequences import ascii_upper, low_quality_letters
from strandloom.settings import INDEX_K
from strandloom.sources.tables import collect_settings


def adapter_list(probes: DataFrame) -> list[str]:
    """Collect the distinct sequences of probes whose kind is ``adapter``."""
    adapters = probes.where("kind = 'adapter' AND seq IS NOT NULL").select("seq")
    return [row.seq for row in collect_settings(adapters, "adapters")]


def trim_reads(
    reads: DataFrame,
    adapters: Sequence[str],
    min_adapter_overlap: int = 12,
    min_quality: int = 20,
    min_poly_a: int = 10,
    min_length: int = INDEX_K + 1,
) -> DataFrame:
    """Trim reads and drop those left with fewer than ``min_length`` bases.

    Adapters are trimmed first, either at a full match or where the read ends in an adapter prefix
    of at least ``min_adapter_overlap`` characters. Trailing low-quality bases are trimmed next, if
    ``quals`` has the same length as the read, followed by the poly-A tail. ASCII case is ignored.

    Returns ``(read_id, trimmed_seq, n_removed, had_adapter)``.
    """
    usable = [adapter for adapter in adapters if len(adapter) >= min_adapter_overlap]
    insert_len = F.coalesce("adapter_at", F.length("seq"))
    trimmed_quals = F.rtrim(
        F.left("quals", insert_len), F.lit(low_quality_letters(min_quality))
    )
    has_quals = F.length("quals") == F.length("seq")
    n_kept = F.expr(
        f"if(n_called - n_before_tail >= {min_poly_a}, n_before_tail, n_called)"
    )
    return (
        reads.select("read_id", "seq", "quals", ascii_upper("seq").alias("letters"))
        .withColumn(
            "adapters", F.transform(F.lit(usable).cast("array<string>"), ascii_upper)
        )
        .withColumn("adapter_at", _first_adapter_start(min_adapter_overlap))
        .withColumn(
            "n_called", F.when(has_quals, F.length(trimmed_quals)).otherwise(insert_len)
        )
        .withColumn(
            "n_before_tail",
            F.length(F.rtrim(F.left("letters", "n_called"), F.lit("A"))),
        )
        .withColumn("n_kept", prevent_inlining(n_kept))
        .where(F.col("n_kept") >= min_length)
        .selectExpr(
            "read_id",
            "left(seq, n_kept) AS trimmed_seq",
            "bigint(length(seq) - n_kept) AS n_removed",
            "adapter_at IS NOT NULL AS had_adapter",
        )
    )


def _first_adapter_start(min_overlap: int) -> Column:
    """Return the 0-based offset of the first match of ``adapters`` in ``letters``, or null.

    Most reads do not contain the adapter prefix, so a single substring search rules them out.
    """
    prefix_pos = f"instr(letters, left(adapter, {min_overlap}))"
    starts = f"""filter(
        sequence({prefix_pos}, length(letters) - {min_overlap - 1}),
        start -> startswith(adapter, substr(letters, start, length(adapter))))"""
    min_starts = f"transform(adapters, adapter -> if({prefix_pos} > 0, array_min({starts}), NULL))"
    return F.expr(f"array_min({min_starts}) - 1")
