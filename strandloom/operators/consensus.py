"""Correct noisy long reads by majority vote among overlapping reads.

Linked reads match at their chained anchors, so only the segments between anchors and beyond the
outermost ones are aligned. Each difference counts as a vote for an edit. Votes are counted per slot
of a read: slot ``2p`` is the gap before position p, and slot ``2p + 1`` is the base at position p.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.alignment import (
    UNIT_COSTS,
    count_kind,
    global_alignment,
    overlap_alignment,
)
from strandloom.functions.cost_tables import EQUAL, ONLY_A, ONLY_B
from strandloom.functions.scalars import prevent_inlining, collect_sorted_list
from strandloom.functions.sequences import (
    normalize_bases,
    characters,
    orient_to_strand,
    apply_edits,
)
from strandloom.operators.counts import posting_list_sizes
from strandloom.operators.long_reads import anchor_chains
from strandloom.operators.reads import with_sequences
from strandloom.settings import DEFAULT_BOUNDS
from strandloom.sources.scratch import Stored, materialize, tidy
from strandloom.sources.tables import repartition_if_small

# Number of long-read pairs per task, sized so that a task takes a few seconds.
_PAIRS_PER_TASK = 10_000

# Edits tolerated in any segment, however short, before it is rejected as a different locus.
_EDIT_ALLOWANCE = 2


@tidy
def correct_by_consensus(
    reads: DataFrame,
    k: int = 19,
    coverage: int | None = None,
    min_chain: int = 20,
    max_divergence: float = 0.3,
) -> DataFrame:
    """Return each read's consensus as ``(long_id, corrected_seq, n_partners, n_edits)``.

    An edit is applied if more than half of the reads covering its position, including the read
    itself, vote for it. Segments that diverge by more than ``max_divergence`` are treated as
    non-overlapping. ``coverage`` distinguishes repeats from anchors and is estimated from the reads
    if omitted. The output is upper case, with N for unknown characters that no majority replaced.
    ``reads`` must have one row per ``long_id``.
    """
    normalized = materialize(
        reads.select("long_id", normalize_bases("seq").alias("seq"))
    )
    partitioned = repartition_if_small(normalized.df, "long_id")
    chains = anchor_chains(
        partitioned, k, coverage or _estimate_coverage(partitioned, k), min_chain
    )
    overlaps = materialize(_matching_blocks(chains))
    aligned = materialize(
        _align_segments(
            _split_overlaps(overlaps, normalized, k, max_divergence), max_divergence
        )
    )
    partners = overlaps.df.selectExpr("explode(array(src, dst)) AS long_id").groupBy(
        "long_id"
    )
    return (
        normalized.df.join(
            _select_majority_edits(aligned.df).hint("merge"), "long_id", "left"
        )
        .join(partners.count(), "long_id", "left")
        .withColumn("bytes", F.col("seq").cast("binary"))
        .select(
            "long_id",
            apply_edits("bytes", "edits").alias("corrected_seq"),
            F.zeroifnull("count").alias("n_partners"),
            F.expr("bigint(zeroifnull(array_size(edits))) AS n_edits"),
        )
    )


def _estimate_coverage(reads: DataFrame, k: int) -> int:
    """Return the upper quartile of reads per shared k-mer, or the default coverage if higher.

    Each k-mer is counted once, so a high-copy molecule has little effect on the estimate.
    """
    shared_kmers = posting_list_sizes(reads, k, "canonical").where("n_reads > 1")
    quartile = shared_kmers.agg(F.ceil(F.percentile("n_reads", 0.75))).first()[0]
    return max(quartile or 0, DEFAULT_BOUNDS.coverage)


def _matching_blocks(chains: DataFrame) -> DataFrame:
    """Return each pair's longest chain as blocks of consecutive anchors.

    ``firsts`` and ``lasts`` hold the first and last anchor of each block.
    """

    def block_ends(step: int) -> str:
        neighbour = f"get(chain, i + {step})"
        is_adjacent = f"{neighbour}.p = a.p + {step} AND {neighbour}.q = a.q + {step}"
        return f"filter(chain, (a, i) -> NOT coalesce({is_adjacent}, false))"

    longest_first = Window.partitionBy("src", "dst").orderBy(
        F.desc("chain_len"), "strand"
    )
    return (
        chains.selectExpr(
            "*", f"{block_ends(-1)} AS firsts", f"{block_ends(1)} AS lasts"
        )
        .withColumn("rank", F.row_number().over(longest_first))
        .where("rank = 1")
        .selectExpr("src", "dst", "strand = '+' AS along", "firsts", "lasts")
    )


def _symmetrize_overlaps(pairs: DataFrame, k: int) -> DataFrame:
    """Emit each overlap twice, once for each of its reads.

    ``own`` is the read to correct and ``other`` is its partner, oriented to the same strand. Both
    are cast to binary so that substrings can be extracted without a scan.
    """

    def dst_anchors(forward_col: str, reverse_col: str) -> str:
        reverse_anchor = f"struct(size_b - {k} - a.q AS p, size_a - {k} - a.p AS q)"
        swapped = f"transform({forward_col}, a -> struct(a.q AS p, a.p AS q))"
        return f"if(along, {swapped}, reverse(transform({reverse_col}, a -> {reverse_anchor})))"

    both_directions = f"""inline(array(
        struct(src AS long_id, seq_a AS own, seq_b AS other, firsts, lasts),
        struct(dst AS long_id, seq_b AS own, seq_a AS other,
               {dst_anchors("firsts", "lasts")} AS firsts,
               {dst_anchors("lasts", "firsts")} AS lasts)))"""
    return (
        pairs.selectExpr(
            "*", "octet_length(seq_a) AS size_a", "octet_length(seq_b) AS size_b"
        )
        .selectExpr("along", both_directions)
        .withColumn("own", F.col("own").cast("binary"))
        .withColumn("other", orient_to_strand("other", F.col("along")).cast("binary"))
    )


def _split_overlaps(
    overlaps: Stored, reads: Stored, k: int, max_divergence: float
) -> DataFrame:
    """Split each overlap into a head, inner segments between anchor blocks, and a tail.

    ``seq_a`` and ``seq_b`` are the subsequences of the two reads starting at ``at``. The reads
    match from ``start`` up to ``at``. The head and tail include the outermost anchor and as much of
    the longer read as the shorter one could align to.
    """

    def segment_expr(
        kind: str, start: str, own: tuple[str, str], other: tuple[str, str]
    ) -> str:
        return f"""struct('{kind}' AS piece, {start} AS start, {own[0]} AS at,
            string(substr(own, {own[0]} + 1, {own[1]})) AS seq_a,
            string(substr(other, {other[0]} + 1, {other[1]})) AS seq_b)"""

    def max_extension(own_flank: str, other_flank: str) -> Column:
        return F.expr(
            f"int(least({own_flank}, {other_flank}) * {1 + max_divergence}) + {k}"
        )

    head_spans = [
        (f"greatest(first.{x} - back, 0)", f"least(first.{x}, back) + {k}")
        for x in "pq"
    ]
    inner_spans = [(f"a.{x}", f"firsts[i + 1].{x} - a.{x}") for x in "pq"]
    head = segment_expr("head", "first.p", *head_spans)
    inner = segment_expr("inner", "firsts[i].p", *inner_spans)
    tail = segment_expr(
        "tail", "element_at(firsts, -1).p", ("last.p", "ahead"), ("last.q", "ahead")
    )
    inner_segments = f"transform(slice(lasts, 1, size(lasts) - 1), (a, i) -> {inner})"
    pairs = with_sequences(overlaps.dealt_out(_PAIRS_PER_TASK), reads, "long_id")
    return (
        _symmetrize_overlaps(pairs, k)
        .selectExpr("*", "firsts[0] AS first", "element_at(lasts, -1) AS last")
        .withColumn("back", max_extension("first.p", "first.q"))
        .withColumn(
            "ahead", max_extension("length(own) - last.p", "length(other) - last.q")
        )
        .selectExpr(
            "long_id", f"inline(concat(array({head}, {tail}), {inner_segments}))"
        )
    )


def _align_segments(segments: DataFrame, max_divergence: float) -> DataFrame:
    """Return ``[start, stop)``, ``kinds`` and ``aln_b`` for segments within the divergence limit.

    Inner segments are aligned globally. A head or tail is aligned until either read ends, and is
    kept only if the alignment passes through its anchor.
    """
    is_inner = F.col("piece") == "inner"
    global_aln = global_alignment(F.when(is_inner, F.col("seq_a")), "seq_b", UNIT_COSTS)
    overlap_aln = overlap_alignment(F.when(~is_inner, F.col("seq_a")), "seq_b")
    alignments = prevent_inlining(
        F.struct(global_aln.alias("whole"), overlap_aln.alias("loose"))
    )
    aln_cols = {
        name: F.coalesce(f"whole.{name}", f"loose.{name}")
        for name in ("kinds", "aln_b")
    }
    aln_len = F.length("kinds")
    is_anchored = """CASE piece
        WHEN 'head' THEN loose.end_a = length(seq_a) AND loose.end_b = length(seq_b)
        WHEN 'tail' THEN loose.end_a = size_a AND loose.end_b = size_b
        ELSE true END"""
    return (
        segments.withColumn("best", alignments)
        .select("*", "best.*")
        .withColumns(aln_cols)
        .withColumn("size_a", aln_len - count_kind("kinds", ONLY_B))
        .withColumn("size_b", aln_len - count_kind("kinds", ONLY_A))
        .where(is_anchored)
        .where(
            aln_len - count_kind("kinds", EQUAL)
            <= _EDIT_ALLOWANCE + max_divergence * aln_len
        )
        .withColumn("at", F.expr("at + if(piece = 'head', length(seq_a) - size_a, 0)"))
        .selectExpr(
            "long_id",
            "least(start, at) AS start",
            "at",
            "if(piece = 'head', start, at + size_a) AS stop",
            "kinds",
            "aln_b",
        )
    )


def _extract_edit_votes(aligned: DataFrame) -> DataFrame:
    """Return ``(long_id, slot, text)`` per substitution, deleted base and run of inserted bases."""
    is_insertion = f"kind = '{ONLY_B}'"
    position = f"bigint(at) + length(replace(left(kinds, place), '{ONLY_B}'))"
    text_len = (
        f"length(regexp_extract(substr(kinds, place + 1), '^({ONLY_B}+|[^{ONLY_A}]?)'))"
    )
    return (
        aligned.select("*", F.posexplode(characters("kinds")).alias("place", "kind"))
        .where(
            f"kind != '{EQUAL}' AND NOT ({is_insertion} AND endswith(left(kinds, place), kind))"
        )
        .selectExpr(
            "long_id",
            f"2 * ({position}) + if({is_insertion}, 0, 1) AS slot",
            f"substr(aln_b, place + 1, {text_len}) AS text",
        )
    )


def _select_majority_edits(aligned: DataFrame) -> DataFrame:
    """Return each read's ``edits`` backed by a majority of covering reads, sorted by position."""
    # A running sum over segment boundaries gives the number of partners covering each slot.
    boundaries = aligned.selectExpr(
        "long_id", "stack(2, 2L * start, 1, 2L * stop, -1) AS (slot, step)"
    )
    n_partners = F.sum("step").over(Window.partitionBy("long_id").orderBy("slot"))
    edit = F.expr("struct(int(slot DIV 2) AS start, int(slot % 2) AS size, text)")
    return (
        _extract_edit_votes(aligned)
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("long_id", "slot", "text")
        .agg(F.count("text").alias("votes"), F.sum("step").alias("step"))
        .withColumn("partners", n_partners)
        .where("2 * votes > partners + 1")
        .groupBy("long_id")
        .agg(collect_sorted_list(edit).alias("edits"))
    )
