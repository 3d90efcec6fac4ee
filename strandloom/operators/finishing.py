"""Finish a draft assembly: close the gaps within contigs, and join contigs into scaffolds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.functions.sequences import is_all_bases, orient_to_strand, strand_sign
from strandloom.operators.chains import lay_out
from strandloom.operators.genomes import unique_loci
from strandloom.operators.joins import lookup
from strandloom.operators.kmers import canonical_windows
from strandloom.operators.skew import Expansion
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import materialize, tidy

_GAP_PATTERN = "[Nn]+"
_GAP_KEY = ("contig_id", "gap_no")


@tidy
def fill_gaps(
    contigs: DataFrame, reads: DataFrame, k: int = CANONICAL_K, min_votes: int = 2
) -> DataFrame:
    """Replace runs of N in each contig with the consensus of the reads that span them.

    A gap's flanks are the k bases on either side, and must be unique in the contigs. A read that
    contains each flank once, in order, votes for the bases between them. The consensus needs at
    least ``min_votes`` votes and a strict majority. ``reads`` has one row per ``read_id``.

    Returns ``(contig_id, filled_seq, n_gaps, n_filled)``.
    """
    split_contigs = contigs.select(
        "contig_id",
        F.split("seq", _GAP_PATTERN).alias("parts"),
        F.regexp_extract_all("seq", F.lit(_GAP_PATTERN), 0).alias("runs"),
    )
    gaps_sql = f"""transform(runs, (run, i) -> struct(
        i AS gap_no, run, right(parts[i], {k}) AS before, left(parts[i + 1], {k}) AS after))"""
    gaps = materialize(split_contigs.select("contig_id", F.inline(F.expr(gaps_sql)))).df
    consensus = (
        _gap_votes(reads, _unique_flanks(gaps, contigs, k), k)
        .groupBy(*_GAP_KEY, "letters")
        .count()
        .groupBy(*_GAP_KEY)
        .agg(
            F.max(F.struct("count", "letters")).alias("best"),
            F.sum("count").alias("votes"),
        )
        .where(f"best.count >= {min_votes} AND 2 * best.count > votes")
        .select(*_GAP_KEY, "best.letters")
    )
    fill = F.struct("gap_no", F.coalesce("letters", "run").alias("text"))
    fills_by_contig = (
        gaps.join(consensus, list(_GAP_KEY), "left")
        .groupBy("contig_id")
        .agg(
            collect_sorted_list(fill).alias("fillings"),
            F.count("letters").alias("n_filled"),
        )
    )
    segments_sql = (
        "transform(parts, (part, i) -> concat_ws('', part, get(fillings, i).text))"
    )
    return split_contigs.join(fills_by_contig, "contig_id", "left").selectExpr(
        "contig_id",
        f"array_join({segments_sql}, '') AS filled_seq",
        "bigint(zeroifnull(array_size(fillings))) AS n_gaps",
        "zeroifnull(n_filled) AS n_filled",
    )


@tidy
def scaffold(
    contigs: DataFrame,
    long_reads: DataFrame,
    k: int = CANONICAL_K,
    min_seeds: int = 50,
    min_bridges: int = 2,
) -> DataFrame:
    """Order and orient contigs into scaffolds using the long reads that span them.

    A read hits a contig if it has at least ``min_seeds`` k-mers unique to that contig, and bridges
    the contig ends between consecutive hits. Two ends are linked if at least ``min_bridges`` reads
    bridge them, and fewer bridge either to any other end. A linear scaffold starts at the terminal
    contig with the smaller id; a circular one starts at its smallest id, on the forward strand.
    ``long_reads`` has one row per ``long_id``.

    Returns ``(contig_id, scaffold_id, pos, strand, is_ring)``.
    """
    links = _reciprocal_best_matches(
        _find_bridges(contigs, long_reads, k, min_seeds), min_bridges
    )
    predecessors = links.selectExpr(
        "struct(own.contig_id, own.is_tail AS reversed) AS id",
        "struct(other.contig_id, NOT other.is_tail AS reversed) AS previous",
    )
    strands = contigs.selectExpr("contig_id", "explode(array(false, true)) AS reversed")
    nodes = strands.selectExpr("struct(contig_id, reversed) AS id", "1 AS weight")
    # Each scaffold is laid out on both strands; keep the layout with the smaller start node.
    return (
        lay_out(nodes.join(predecessors, "id", "left"))
        .groupBy("id.contig_id")
        .agg(
            F.min(F.struct("chain_id", "reach", "id.reversed", "is_ring")).alias(
                "place"
            )
        )
        .select(
            "contig_id",
            F.col("place.chain_id.contig_id").alias("scaffold_id"),
            F.col("place.reach").alias("pos"),
            strand_sign(~F.col("place.reversed")).alias("strand"),
            "place.is_ring",
        )
    )


def _unique_flanks(gaps: DataFrame, contigs: DataFrame, k: int) -> DataFrame:
    """Return ``(kmer, contig_id, gap_no, is_before, flank_forward)`` for flanks that occur once."""
    sides = gaps.selectExpr(
        *_GAP_KEY, "stack(2, true, before, false, after) AS (is_before, seq)"
    )
    flanks = materialize(
        canonical_windows(sides, k).selectExpr(
            "kmer", *_GAP_KEY, "is_before", "forward AS flank_forward"
        )
    )
    windows = Expansion(contigs.select("seq"), lambda df: canonical_windows(df, k))
    counts = (
        lookup(windows, flanks.df.select("kmer").distinct(), "kmer")
        .groupBy("kmer")
        .count()
    )
    return flanks.df.join(counts.where("count = 1"), "kmer", "left_semi")


def _gap_votes(reads: DataFrame, flanks: DataFrame, k: int) -> DataFrame:
    """Return ``(contig_id, gap_no, letters)`` for each read that spans a gap."""
    windows = Expansion(
        reads.select("read_id", "seq"), lambda df: canonical_windows(df, k)
    )
    spans = materialize(
        lookup(windows, flanks, "kmer")
        .withColumn("along", F.expr("forward = flank_forward"))
        .groupBy("read_id", *_GAP_KEY)
        .agg(
            F.expr("count(*) = 2 AND min(along) = max(along) AS is_clear"),
            F.min("along").alias("along"),
            F.expr(f"min(pos) FILTER (WHERE is_before = along) + {k} AS start"),
            F.expr("min(pos) FILTER (WHERE is_before != along) AS stop"),
        )
        .where("is_clear AND start <= stop")
    )
    return (
        reads.join(spans.join_side(), "read_id")
        .withColumn("letters", F.expr("substr(seq, start + 1, stop - start)"))
        .where(is_all_bases("letters"))
        .select(
            *_GAP_KEY,
            orient_to_strand("upper(letters)", F.col("along")).alias("letters"),
        )
    )


def _find_bridges(
    contigs: DataFrame, long_reads: DataFrame, k: int, min_seeds: int
) -> DataFrame:
    """Return ``(own, other)`` pairs of contig ends, in both directions for each bridging read."""
    windows = Expansion(
        long_reads.select("long_id", "seq"), lambda df: canonical_windows(df, k)
    )
    hits = (
        lookup(windows, unique_loci(contigs, k), "kmer")
        .groupBy("long_id", "contig_id")
        .agg(
            F.count("*").alias("n_seeds"),
            F.expr("2 * count_if(forward = contig_forward) >= count(*) AS forwards"),
            F.min("pos").alias("first_pos"),
        )
        .where(F.col("n_seeds") >= min_seeds)
    )
    entry_end = F.expr("struct(contig_id, NOT forwards AS is_tail)")
    read_window = Window.partitionBy("long_id").orderBy("first_pos")
    return (
        hits.withColumn("exited", F.expr("struct(contig_id, forwards AS is_tail)"))
        .withColumn("entered", F.lead(entry_end).over(read_window))
        .where("entered IS NOT NULL")
        .selectExpr("stack(2, exited, entered, entered, exited) AS (own, other)")
    )


def _reciprocal_best_matches(bridges: DataFrame, min_bridges: int) -> DataFrame:
    """Return the ``(own, other)`` ends that are each other's unique best match by bridge count."""
    best_matches = (
        bridges.groupBy("own", "other")
        .count()
        .where(F.col("count") >= min_bridges)
        .groupBy("own")
        .agg(
            F.expr("max(struct(count, other)).other AS other"),
            F.expr("min(struct(-count, other)).other AS first_leader"),
        )
        .where("other = first_leader")
    )
    pair_window = Window.partitionBy(
        F.least("own", "other"), F.greatest("own", "other")
    )
    return best_matches.withColumn("n_sides", F.count("*").over(pair_window)).where(
        "n_sides = 2"
    )
