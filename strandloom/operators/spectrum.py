"""Per-sample k-mer spectra, and the coverage and error estimates derived from them.

A spectrum has one row per observed depth, at most the square root of twice the number of windows,
so all data downstream of the count is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.functions.sequences import NON_BASE_PATTERN
from strandloom.operators.counts import kmer_depths
from strandloom.operators.joins import lookup
from strandloom.settings import CANONICAL_K, DEFAULT_BOUNDS, CoverageBounds


def depth_histogram(reads: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Return ``(sample_id, depth, n_kmers)``: the distinct k-mer count per sample and depth."""
    depths = kmer_depths(reads, k, by=["sample_id"])
    return depths.groupBy("sample_id", "depth").agg(F.count("*").alias("n_kmers"))


def with_window_share(histogram: DataFrame) -> DataFrame:
    """Add ``window_share``, the fraction of a sample's k-mer windows at or below each depth."""
    n_windows = F.sum(F.col("depth") * F.col("n_kmers"))
    sample_window = Window.partitionBy("sample_id")
    cumulative_share = n_windows.over(sample_window.orderBy("depth")) / n_windows.over(
        sample_window
    )
    return histogram.withColumn("window_share", cumulative_share)


def estimate_coverage(
    reads: DataFrame,
    samples: DataFrame,
    k: int = CANONICAL_K,
    min_depth: int = DEFAULT_BOUNDS.solid,
) -> DataFrame:
    """Estimate peak depth, genome size and coverage for each sample in the sample sheet.

    ``coverage_ratio`` is the observed coverage divided by the sheet's ``est_coverage``.
    """
    matched_reads = lookup(reads, samples.select("sample_id"), "sample_id", "left_semi")
    solid_filter = f"FILTER (WHERE depth >= {min_depth})"
    spectrum_stats = (
        depth_histogram(matched_reads, k)
        .groupBy("sample_id")
        .agg(
            F.expr(
                f"min_by(depth, struct(-n_kmers, depth)) {solid_filter} AS peak_depth"
            ),
            F.expr(f"sum(depth * n_kmers) {solid_filter} AS solid_windows"),
            F.expr("sum(depth * n_kmers) AS windows"),
        )
    )
    n_bases = F.sum(F.length(F.regexp_replace("seq", NON_BASE_PATTERN, "")))
    return (
        samples.join(spectrum_stats, "sample_id", "left")
        .join(
            matched_reads.groupBy("sample_id").agg(n_bases.alias("bases")),
            "sample_id",
            "left",
        )
        .withColumn("base_coverage", F.expr("peak_depth * double(bases) / windows"))
        .selectExpr(
            "sample_id",
            "peak_depth",
            "solid_windows DIV peak_depth AS genome_size",
            "base_coverage",
            "if(est_coverage > 0, base_coverage / est_coverage, NULL) AS coverage_ratio",
        )
    )


def fit_depth_mixture(
    histogram: DataFrame,
    bounds: CoverageBounds = DEFAULT_BOUNDS,
    iterations: int = 20,
    error_rate: float = 0.1,
) -> DataFrame:
    """Fit a two-component Poisson mixture (errors and true k-mers) to each sample's ``depth - 1``.

    Repeats are excluded, leaving a few dozen bins per sample, so expectation-maximization runs
    within a single row. It is initialized with equal weights and with rates of ``error_rate`` and
    ``bounds.coverage - 1``.
    """
    initial_components = ", ".join(
        f"struct(0.5D AS weight, {rate}D AS rate)"
        for rate in (error_rate, bounds.coverage - 1)
    )
    fit_sql = f"aggregate(sequence(1, {iterations}), array({initial_components}), (mix, step) -> {_em_update_sql()})"
    return (
        histogram.where(
            F.col("sample_id").isNotNull() & (F.col("depth") < bounds.repeat)
        )
        .groupBy("sample_id")
        .agg(
            F.sum("n_kmers").alias("n_kmers"),
            collect_sorted_list(F.expr("struct(depth - 1 AS x, n_kmers AS n)")).alias(
                "bins"
            ),
        )
        .withColumn("fit", F.expr(fit_sql))
        .selectExpr(
            "sample_id",
            "n_kmers",
            "fit[0].weight AS error_share",
            "fit[0].rate + 1 AS error_depth",
            "fit[1].rate + 1 AS true_depth",
        )
    )


def _em_update_sql() -> str:
    """Build SQL for one EM update of ``mix``: refit each component to its expected bin counts."""

    def build_density_sql(component: str) -> str:
        # The factorial is the same for both components, so it cancels out.
        return f"{component}.weight * exp(-{component}.rate) * pow({component}.rate, bin.x)"

    expected_count = f"bin.n * {build_density_sql('part')} / ({build_density_sql('mix[0]')} + {build_density_sql('mix[1]')})"
    return f"""transform(mix, part -> aggregate(
        bins,
        struct(0D AS mass, 0D AS moment),
        (sums, bin) -> struct(
            sums.mass + {expected_count} AS mass,
            sums.moment + bin.x * {expected_count} AS moment),
        sums -> struct(
            sums.mass / n_kmers AS weight,
            if(sums.mass > 0, sums.moment / sums.mass, part.rate) AS rate)))"""
