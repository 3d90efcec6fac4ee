"""Result checks for plans that cannot be expressed in SQL.

Each check takes the plan's result and the input data directory. Exact plans are compared with a
brute-force reference; estimates are checked against error bounds and models on held-out accuracy.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from statistics import median_low

import numpy as np
import pyarrow.parquet as pq

from tests import brute_force
from tests.brute_force import (
    alignment_columns,
    alignment_cost,
    canonical_kmers,
    reverse_complement,
)
from tests.compare import assert_rows, collect_rows


def table(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def load_sequences(data_dir, table_name):
    return [seq for (seq,) in table(data_dir, table_name, "seq") if seq is not None]


def deduplicate_by_id(rows):
    return dict(sorted((read_id, seq) for read_id, seq in rows if seq is not None))


def load_short_reads(data_dir):
    return deduplicate_by_id(table(data_dir, "dna_reads", "read_id", "seq"))


def long_reads(data_dir):
    return deduplicate_by_id(table(data_dir, "long_reads", "long_id", "seq"))


def load_pairs(data_dir):
    return set(table(data_dir, "seq_pairs", "pair_id", "seq_a", "seq_b"))


def load_labelled_pairs(data_dir):
    rows = set(
        table(data_dir, "seq_pairs", "pair_id", "seq_a", "seq_b", "same_locus", "fold")
    )
    return [row for row in rows if None not in row[1:3]]


def load_edges(data_dir):
    return table(data_dir, "read_edges", "src", "dst")


def kmer_depths(seqs, k=21):
    return Counter(kmer for seq in seqs for kmer in canonical_kmers(seq, k))


def key_sizes_by_sample(data_dir):
    sizes = defaultdict(Counter)
    for sample_id, seq in table(data_dir, "dna_reads", "sample_id", "seq"):
        sizes[sample_id].update(set(brute_force.rolling_keys(seq, 15)))
    return {sample_id: counts for sample_id, counts in sizes.items() if counts}


def strong_links(reads, min_shared):
    links = brute_force.links(brute_force.filtered_postings(reads))
    return {
        pair: n_shared for pair, n_shared in links.items() if n_shared >= min_shared
    }


def read_alignment_job(df, data_dir):
    line_pattern = re.compile(r"([+-]?[0-9]+)\t(?=.*[^\t])([^\t\r\n]*)[^\r\n]*")
    matches = (
        line_pattern.fullmatch(text)
        for (text,) in table(data_dir, "read_lines", "line_text")
    )
    reads = [
        (int(match[1]), match[2])
        for match in matches
        if match and -(2**63) <= int(match[1]) < 2**63
    ]
    seqs = deduplicate_by_id(reads)
    links = strong_links(reads, 50)
    assert_rows(
        df, [(a, b, n, alignment_cost(seqs[a], seqs[b])) for (a, b), n in links.items()]
    )


def align_cost(df, data_dir):
    param_sets = table(data_dir, "param_sets", "param_id", "mismatch_cost", "gap_open")
    expected = [
        (pair_id, param_id, alignment_cost(a, b, *costs))
        for pair_id, a, b in load_pairs(data_dir)
        for param_id, *costs in param_sets
        if min(costs) >= 0
    ]
    assert_rows(df, expected)


def align_traceback(df, data_dir):
    assert_rows(
        df,
        [
            (pair_id, *brute_force.gapped_alignment(a, b))
            for pair_id, a, b in load_pairs(data_dir)
        ],
    )


def align_affine_cost(df, data_dir):
    assert_rows(
        df,
        [
            (pair_id, brute_force.affine_cost(a, b))
            for pair_id, a, b in load_pairs(data_dir)
        ],
    )


def align_overlap_score(df, data_dir):
    non_empty_pairs = (pair for pair in load_pairs(data_dir) if all(pair[1:]))
    assert_rows(
        df,
        [
            (pair_id, *brute_force.best_overlap(a, b))
            for pair_id, a, b in non_empty_pairs
        ],
    )


def read_link_alignments(df, data_dir):
    """Check every link, and the alignments of an evenly spaced sample of links."""
    reads = load_short_reads(data_dir)
    postings = defaultdict(set)
    for read_id, seq in reads.items():
        for _, kmer in brute_force.windows(seq, 21):
            postings[min(kmer, reverse_complement(kmer))].add((read_id, kmer))
    expected_links = {
        (src, dst, "+" if src_kmer == dst_kmer else "-")
        for occurrences in postings.values()
        if 3 <= len(dict(occurrences)) <= 29
        for (src, src_kmer), (dst, dst_kmer) in combinations(sorted(occurrences), 2)
        if src != dst
    }
    rows = sorted(collect_rows(df))
    assert [row[:3] for row in rows] == sorted(expected_links)
    for src, dst, strand, *alignment in rows[:: len(rows) // 150 + 1]:
        dst_revcomp = reads[dst][::-1].translate(str.maketrans("ACGTacgt", "TGCAtgca"))
        oriented_dst = reads[dst] if strand == "+" else dst_revcomp
        assert tuple(alignment) == brute_force.overlap_alignment(
            reads[src], oriented_dst
        )


def alignment_substitutions(df, data_dir):
    base_labels = defaultdict(
        lambda: "other", {base: base.upper() for base in "ACGTNacgtn"}
    )
    base_labels[None] = "gap"
    n_columns, n_pairs = Counter(), Counter()
    for _, a, b, *_ in load_labelled_pairs(data_dir):
        label_pairs = [
            (base_labels[x], base_labels[y]) for x, y in alignment_columns(a, b)
        ]
        n_columns.update(label_pairs)
        n_pairs.update(set(label_pairs))
    assert_rows(
        df,
        [(*label_pair, n, n_pairs[label_pair]) for label_pair, n in n_columns.items()],
    )


def alignment_cost_fit(df, data_dir):
    train_pairs = [
        (a, b)
        for _, a, b, same, fold in load_labelled_pairs(data_dir)
        if same and fold == "train"
    ]
    costs, expected = (1, 2), []
    for iteration in (1, 2, 3):
        op_counts = Counter()
        for a, b in train_pairs:
            columns = alignment_columns(a, b, *costs)
            edit_ops = "".join(
                "g" if None in (x, y) else "e" if x == y else "u" for x, y in columns
            )
            op_counts.update(edit_ops.strip("g"))
        odds = (
            3 * (op_counts["e"] + 1) / (op_counts["u"] + 1),
            2 * (op_counts["e"] + 1) / (op_counts["g"] + 1),
        )
        costs = tuple(max(1, math.floor(math.log2(ratio) + 0.5)) for ratio in odds)
        expected.append(
            (iteration, op_counts["e"], op_counts["u"], op_counts["g"], *costs)
        )
    assert_rows(df, expected)


def edit_distance_join(df, data_dir):
    eligible_seqs = (
        seq for seq in load_sequences(data_dir, "dna_reads") if len(seq) >= 50
    )
    assert_rows(df, brute_force.close_pairs(eligible_seqs))


def read_clusters(df, data_dir):
    reads = table(data_dir, "dna_reads", "read_id", "seq")
    singletons = {read_id: (read_id, read_id, 1) for read_id, _ in reads}
    clustered = {
        row[0]: row for row in brute_force.connected_components(strong_links(reads, 10))
    }
    assert_rows(df, (singletons | clustered).values())


def anchors_by_pair(reads):
    """Map each ``(src, dst, strand)`` to its anchor positions, in each read's original orientation."""
    postings = defaultdict(lambda: defaultdict(list))
    for long_id, seq in reads.items():
        for pos, kmer in brute_force.windows(seq, 21):
            postings[min(kmer, brute_force.reverse_complement(kmer))][long_id].append(
                (pos, kmer)
            )
    anchors = defaultdict(list)
    for hits_by_read in (
        hits_by_read for hits_by_read in postings.values() if len(hits_by_read) < 30
    ):
        unique_hits = sorted(
            (long_id, *hits[0])
            for long_id, hits in hits_by_read.items()
            if len(hits) == 1
        )
        for (src, src_pos, src_kmer), (dst, dst_pos, dst_kmer) in combinations(
            unique_hits, 2
        ):
            anchors[src, dst, "+" if src_kmer == dst_kmer else "-"].append(
                (src_pos, dst_pos)
            )
    return anchors


def chain_length(strand, anchors):
    return brute_force.longest_increasing_length(
        pos if strand == "+" else -pos for _, pos in sorted(anchors)
    )


def long_read_overlaps(df, data_dir):
    chains = [
        (src, dst, strand, chain_length(strand, anchors), len(anchors))
        for (src, dst, strand), anchors in anchors_by_pair(long_reads(data_dir)).items()
    ]
    assert_rows(df, [chain for chain in chains if chain[3] >= 50])


def long_read_chimeras(df, data_dir):
    """Check that anchors directly flank each junction on both sides and that no overlap spans it."""
    anchor_positions = defaultdict(set)
    spans = defaultdict(list)
    for (*ids, strand), anchors in anchors_by_pair(long_reads(data_dir)).items():
        for long_id, starts in zip(ids, zip(*anchors, strict=True), strict=True):
            anchor_positions[long_id].update(starts)
            if chain_length(strand, anchors) == len(anchors) >= 20:
                spans[long_id].append((min(starts), max(starts)))
    for long_id, left_end, right_start in collect_rows(df):
        left_anchor, right_anchor = left_end - 21, right_start - 1
        assert {left_anchor, right_anchor} <= anchor_positions[long_id]
        assert not any(
            first <= left_anchor and right_anchor <= last
            for first, last in spans[long_id]
        )


def graph_tip_removal(df, data_dir):
    assert_rows(df, brute_force.clip_tips(load_edges(data_dir))[0].items())


def graph_chains(df, data_dir):
    assert_rows(df, brute_force.unbranched_chains(load_edges(data_dir)))


def graph_strong_components(df, data_dir):
    assert_rows(df, brute_force.strong_components(load_edges(data_dir)))


def de_bruijn_unitigs(df, data_dir):
    assert_rows(df, brute_force.unitigs(load_short_reads(data_dir).values()))


def contig_assembly(df, data_dir):
    """Check that contigs agree with the reads' k-mers and cover most of the solid k-mers."""
    depths = kmer_depths(load_short_reads(data_dir).values())
    contigs = df.collect()
    contig_kmers = [kmer for contig in contigs for kmer in canonical_kmers(contig.seq)]
    solid_kmers = {kmer for kmer, depth in depths.items() if 3 <= depth < 30}
    assert len({contig.contig_id for contig in contigs}) == len(contigs)
    assert all(
        contig.length == len(contig.seq) and contig.n_reads > 1 for contig in contigs
    )
    assert sum(kmer in depths for kmer in contig_kmers) >= 0.99 * len(contig_kmers)
    assert len(solid_kmers.intersection(contig_kmers)) >= 0.9 * len(solid_kmers)


def contig_gap_filling(df, data_dir):
    reads = [*load_short_reads(data_dir).values(), *long_reads(data_dir).values()]
    normalized_seqs = (
        re.sub("[^ACGT]", "N", seq.encode().upper().decode()) for seq in reads
    )
    both_strands = [f"{seq} {reverse_complement(seq)}" for seq in normalized_seqs]
    depths = kmer_depths(load_sequences(data_dir, "ref_contigs"))

    def find_consensus_fill(gap):
        flanks = gap.string[: gap.start()][-21:], gap.string[gap.end() :][:21]
        if [depths[kmer] for flank in flanks for kmer in canonical_kmers(flank)] != [
            1,
            1,
        ]:
            return None
        left, right = map(str.upper, flanks)
        votes = Counter(
            fill
            for seq in both_strands
            if all(0 <= seq.find(flank) == seq.rfind(flank) for flank in (left, right))
            for fill in re.findall(f"{left}([ACGT]*){right}", seq)
        )
        return next(
            (fill for fill, n in votes.items() if n >= 2 and 2 * n > votes.total()),
            None,
        )

    def fill_gaps(seq):
        gaps = [
            (gap, find_consensus_fill(gap)) for gap in re.finditer("[Nn]+", seq or "")
        ]
        closed_gaps = [(gap, fill) for gap, fill in gaps if fill is not None]
        for gap, fill in reversed(closed_gaps):
            seq = seq[: gap.start()] + fill + seq[gap.end() :]
        return seq, len(gaps), len(closed_gaps)

    contigs = table(data_dir, "ref_contigs", "contig_id", "seq")
    assert_rows(df, [(contig_id, *fill_gaps(seq)) for contig_id, seq in contigs])


def contig_scaffolding(df, data_dir):
    contigs = dict(table(data_dir, "ref_contigs", "contig_id", "seq"))
    kmer_index = defaultdict(list)
    for contig_id, seq in contigs.items():
        for _, kmer in brute_force.windows(seq or "", 21):
            kmer_index[kmer].append((contig_id, True))
            kmer_index[reverse_complement(kmer)].append((contig_id, False))
    link_counts = defaultdict(Counter)
    for seq in long_reads(data_dir).values():
        matches = defaultdict(list)
        for _, kmer in brute_force.windows(seq, 21):
            if len(kmer_index[kmer]) == 1:
                matches[kmer_index[kmer][0][0]].append(kmer_index[kmer][0][1])
        hits = [
            (contig_id, 2 * sum(fwd) < len(fwd))
            for contig_id, fwd in matches.items()
            if len(fwd) >= 50
        ]
        for (a, a_reversed), (b, b_reversed) in pairwise(hits):
            link_counts[a, a_reversed][b, b_reversed] += 1
            link_counts[b, not b_reversed][a, not a_reversed] += 1
    best_links = {
        src: dst
        for src, counts in link_counts.items()
        for dst, n in counts.items()
        if n >= 2 and sum(count >= n for count in counts.values()) == 1
    }
    successors = {
        a: b
        for a, b in best_links.items()
        if best_links.get((b[0], not b[1])) == (a[0], not a[1])
    }
    placements = {}
    for start in sorted(product(contigs, (False, True))):
        path = [start]
        while successors.get(path[-1], start) != start:
            path.append(successors[path[-1]])
        if (is_circular := path[-1] in successors) or start not in successors.values():
            for pos, (contig_id, is_reversed) in enumerate(path, 1):
                placements.setdefault(
                    contig_id,
                    (contig_id, start[0], pos, "+-"[is_reversed], is_circular),
                )
    assert_rows(df, placements.values())


def long_read_consensus(df, data_dir):
    """Check that every read is returned and that the distinct k-mer count does not increase."""
    raw_reads = long_reads(data_dir)
    rows = df.collect()
    assert sorted(row.long_id for row in rows) == list(raw_reads)
    for row in rows:
        normalized_seq = re.sub("[^ACGTacgt]", "N", raw_reads[row.long_id]).upper()
        assert (
            row.n_partners > 1 if row.n_edits else row.corrected_seq == normalized_seq
        )
    assert len(kmer_depths(row.corrected_seq for row in rows)) <= len(
        kmer_depths(raw_reads.values())
    )


def coverage_normalization(df, data_dir):
    read_kmers = {
        read_id: canonical_kmers(seq)
        for read_id, seq in load_short_reads(data_dir).items()
    }
    depths = Counter(kmer for kmers in read_kmers.values() for kmer in kmers)
    medians = {
        read_id: median_low(map(depths.get, kmers))
        for read_id, kmers in read_kmers.items()
        if kmers
    }
    sampled_rows = collect_rows(df)
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert (
        {read for read in medians.items() if read[1] <= 10}
        <= set(sampled_rows)
        <= medians.items()
    )
    for low, high in ((11, 29), (30, 99), (100, math.inf)):
        expected = sum(10 / depth for depth in medians.values() if low <= depth <= high)
        actual = sum(low <= depth <= high for _, depth in sampled_rows)
        assert abs(actual - expected) <= 4 * math.sqrt(expected) + 2


def approx_distinct_kmers(df, data_dir):
    sizes = key_sizes_by_sample(data_dir)
    expected = {("sample", sample_id): len(keys) for sample_id, keys in sizes.items()}
    expected["all", None] = len(set().union(*sizes.values()))
    assert_rows(df.select("scope", "sample_id"), expected)
    for scope, sample_id, estimate in collect_rows(df):
        assert abs(estimate - expected[scope, sample_id]) <= max(
            0.05 * expected[scope, sample_id], 2
        )


def approx_heavy_kmers(df, data_dir):
    seqs = load_sequences(data_dir, "dna_reads")
    sizes = {
        key: len(ids) for key, ids in brute_force.postings(enumerate(seqs)).items()
    }
    estimates = dict(collect_rows(df))
    assert {
        key for key, size in sizes.items() if size >= 0.005 * len(seqs)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert sizes[key] >= 0.004 * len(seqs) and abs(
            estimate - sizes[key]
        ) <= 0.001 * len(seqs)


def check_approx_posting_quantiles(df, data_dir):
    sizes_by_sample = key_sizes_by_sample(data_dir)
    rows = collect_rows(df)
    assert Counter(row[:2] for row in rows) == Counter(
        product(sizes_by_sample, (50, 75, 90, 95, 99))
    )
    for sample_id, pct, size in rows:
        sizes = np.array(list(sizes_by_sample[sample_id].values()))
        assert size in sizes
        assert 100 * (sizes < size).mean() <= pct + 0.5
        assert 100 * (sizes <= size).mean() >= pct - 0.5


def check_approx_kmer_spectrum(df, data_dir):
    estimates = {(k, depth): n for k, depth, n in collect_rows(df)}
    assert len(estimates) == 90
    for k in (15, 21, 31):
        depths = kmer_depths(load_sequences(data_dir, "dna_reads"), k)
        expected = Counter(min(depth, 30) for depth in depths.values())
        for depth in range(1, 31):
            tolerance = 0.1 * expected[depth] + 0.002 * len(depths)
            assert abs(estimates[k, depth] - expected[depth]) <= tolerance


def check_approx_sample_similarity(df, data_dir):
    kmer_sets = defaultdict(set)
    for sample_id, seq in table(data_dir, "dna_reads", "sample_id", "seq"):
        if sample_id is not None and (kmers := canonical_kmers(seq)):
            kmer_sets[sample_id].update(kmers)
    rows = collect_rows(df)
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(kmer_sets), 2))
    for a, b, estimate in rows:
        exact_jaccard = len(kmer_sets[a] & kmer_sets[b]) / len(
            kmer_sets[a] | kmer_sets[b]
        )
        assert 0 <= estimate <= 1
        assert abs(estimate - exact_jaccard) <= (
            0 if exact_jaccard == 1 else 0.01 + 0.1 * exact_jaccard
        )


def check_approx_long_read_links(df, data_dir):
    kmers = {
        long_id: set(canonical_kmers(seq))
        for long_id, seq in long_reads(data_dir).items()
    }
    candidates = [
        (a, b) for a, b in combinations(kmers, 2) if not kmers[a].isdisjoint(kmers[b])
    ]
    exact_jaccard = {
        (a, b): len(kmers[a] & kmers[b]) / len(kmers[a] | kmers[b])
        for a, b in candidates
    }
    rows = collect_rows(df)
    actual = {(src, dst): jaccard for src, dst, jaccard in rows}
    expected_pairs = {pair for pair, jaccard in exact_jaccard.items() if jaccard >= 0.2}
    assert len(actual) == len(rows) and actual.keys() <= expected_pairs
    assert len(actual) >= 0.95 * len(expected_pairs)
    assert all(pair in actual for pair in expected_pairs if exact_jaccard[pair] == 1)
    assert all(
        math.isclose(jaccard, exact_jaccard[pair]) for pair, jaccard in actual.items()
    )


def check_approx_genome_screen(df, data_dir):
    genome_kmers = set(kmer_depths(load_sequences(data_dir, "ref_contigs")))
    kmer_sets = {
        read_id: set(canonical_kmers(seq))
        for read_id, seq in load_short_reads(data_dir).items()
    }
    rows, false_positives = collect_rows(df), 0
    assert sorted(row[:2] for row in rows) == [
        (read_id, len(kmers)) for read_id, kmers in kmer_sets.items()
    ]
    for read_id, n_kmers, n_found in rows:
        assert len(kmer_sets[read_id] & genome_kmers) <= n_found <= n_kmers
        false_positives += n_found - len(kmer_sets[read_id] & genome_kmers)
    assert false_positives <= 0.02 * sum(
        len(kmers - genome_kmers) for kmers in kmer_sets.values()
    )


def read_taxon_classifier(df, data_dir):
    reads = load_short_reads(data_dir)
    rows = collect_rows(df)
    labels = table(data_dir, "read_labels", "read_id", "taxon", "fold")
    labels = [row for row in labels if row[0] in reads and row[1] is not None]
    train_labels = [taxon for _, taxon, fold in labels if fold == "train"]
    predictions = {read_id: taxon for read_id, taxon, _ in rows}
    assert sorted(row[0] for row in rows) == list(reads)
    assert set(predictions.values()) <= (set(train_labels) or {None})
    assert all(0 <= confidence <= 1 for _, _, confidence in rows)
    seq_predictions = {
        (reads[read_id].encode().upper(), *prediction) for read_id, *prediction in rows
    }
    assert len(seq_predictions) == len(
        {prediction[0] for prediction in seq_predictions}
    )
    correct = [
        predictions[read_id] == taxon
        for read_id, taxon, fold in labels
        if fold == "test"
    ]
    assert sum(correct) >= (0.75 if len(train_labels) >= 1000 else 0.4) * len(correct)


def overlap_classifier(df, data_dir):
    labelled_pairs = load_labelled_pairs(data_dir)
    rows = collect_rows(df)
    assert sorted(row[0] for row in rows) == sorted(pair[0] for pair in labelled_pairs)
    assert all(
        0 <= prob <= 1 and prediction == (prob >= 0.5) for _, prob, prediction in rows
    )
    predictions = {pair_id: prediction for pair_id, _, prediction in rows}
    correct = defaultdict(list)
    for pair_id, _, _, same_locus, fold in labelled_pairs:
        if same_locus is not None:
            correct[fold].append(predictions[pair_id] == same_locus)
    assert sum(correct["test"]) >= (
        0.82 if len(correct["train"]) >= 200 else 0.5
    ) * len(correct["test"])


def check_composition_bins(df, data_dir):
    counts = {
        long_id: Counter(canonical_kmers(seq, 4))
        for long_id, seq in long_reads(data_dir).items()
    }
    sizes = [
        (long_id, counter.total())
        for long_id, counter in counts.items()
        if counter.total() >= 200
    ]
    rows = sorted(collect_rows(df))
    assert [row[:2] for row in rows] == sizes
    if not rows:
        return
    kmers = sorted(set().union(*counts.values()))
    profiles = np.array(
        [[counts[long_id][kmer] / n for kmer in kmers] for long_id, n in sizes]
    )
    bins = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    expected_bins = range(min(5, len(np.unique(profiles, axis=0))))
    assert set(bins) == set(expected_bins)
    centroids = [profiles[bins == bin_id].mean(axis=0) for bin_id in expected_bins]
    centroid_distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assert np.allclose(distances, centroid_distances[bins, np.arange(len(rows))])
    assert (distances <= centroid_distances.min(axis=0) + 1e-12).mean() >= 0.98
    assert (distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() + 1e-12
