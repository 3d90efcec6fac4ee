"""Brute-force reference implementations used to verify the library's Spark results."""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

_CODES = dict(zip("ACGTNacgtn", [0, 1, 2, 3, 4] * 2))
_COMPLEMENT = str.maketrans("ACGT", "TGCA")


def reverse_complement(seq):
    return seq[::-1].translate(_COMPLEMENT)


def pack(bases):
    return sum(_CODES[base] << 2 * pos for pos, base in enumerate(reversed(bases)))


def rolling_keys(seq, k):
    keys, value = [], 0
    for n_consumed, base in enumerate((seq or "")[:-1], 1):
        value = (4 * value + _CODES.get(base, -1) + 2**63) % 2**64 - 2**63
        if n_consumed >= k:
            keys.append(value)
            value %= 2 ** min(4 * k - 4, 64)
    return keys


def windows(seq, k):
    """Return ``(pos, bases)`` for each length-k window that contains only A, C, G and T."""
    matches = re.finditer(f"(?=([ACGTacgt]{{{k}}}))", seq or "")
    return [(match.start(), match[1].upper()) for match in matches]


def canonical_kmers(seq, k=21):
    return [min(bases, reverse_complement(bases)) for _, bases in windows(seq, k)]


def postings(reads, k=15):
    posting_lists = defaultdict(list)
    for read_id, seq in sorted(reads, key=lambda read: read[0]):
        for key in set(rolling_keys(seq, k)):
            posting_lists[key].append(read_id)
    return dict(posting_lists)


def filtered_postings(reads, k=15, coverage=10):
    return {
        key: ids
        for key, ids in postings(reads, k).items()
        if 2 < len(ids) < 3 * coverage
    }


def links(posting_lists):
    return Counter(
        pair
        for ids in posting_lists.values()
        for pair in combinations(sorted(set(ids)), 2)
    )


def cost_table(a, b, mismatch, gap, match=0, border=None):
    border = gap if border is None else border
    table = [[border * j for j in range(len(b) + 1)]]
    for i, x in enumerate(a, 1):
        prev_row, row = table[-1], [border * i]
        for j, y in enumerate(b):
            diagonal_cost = prev_row[j] + (match if x == y else mismatch)
            row.append(min(diagonal_cost, prev_row[j + 1] + gap, row[j] + gap))
        table.append(row)
    return table


def alignment_cost(a, b, mismatch=1, gap=2):
    return None if a is None or b is None else cost_table(a, b, mismatch, gap)[-1][-1]


def alignment_columns(a, b, mismatch=1, gap=2):
    """Return the minimum-cost alignment as pairs of characters, with None for a gap."""
    table = cost_table(a, b, mismatch, gap)
    columns = []
    while a or b:
        moves = [(1, 1, 0 if a[-1:] == b[-1:] else mismatch), (1, 0, gap), (0, 1, gap)]
        i, j = len(a), len(b)
        da, db = next(
            (da, db)
            for da, db, cost in moves
            if i >= da and j >= db and table[i - da][j - db] + cost == table[i][j]
        )
        columns.append((a[-1] if da else None, b[-1] if db else None))
        a, b = a[: i - da], b[: j - db]
    return columns[::-1]


def gapped_alignment(a, b, mismatch=1, gap=2):
    if a is None or b is None:
        return None, None, None, None
    columns = alignment_columns(a, b, mismatch, gap)
    aligned_seqs = (
        "".join(column[side] or "-" for column in columns) for side in (0, 1)
    )
    return alignment_cost(a, b, mismatch, gap), len(columns), *aligned_seqs


def affine_cost(a, b, mismatch=2, gap_open=3, gap_extend=1):
    if a is None or b is None:
        return None
    prev_row = [0] + [gap_open + gap_extend * j for j in range(len(b))]
    vertical_gap = [math.inf] * (len(b) + 1)
    for i, x in enumerate(a):
        row = [gap_open + gap_extend * i]
        horizontal_gap = math.inf
        for j, y in enumerate(b, 1):
            vertical_gap[j] = min(vertical_gap[j] + gap_extend, prev_row[j] + gap_open)
            horizontal_gap = min(horizontal_gap + gap_extend, row[-1] + gap_open)
            row.append(
                min(
                    prev_row[j - 1] + (0 if x == y else mismatch),
                    vertical_gap[j],
                    horizontal_gap,
                )
            )
        prev_row = row
    return prev_row[-1]


def best_overlap(a, b):
    table = cost_table(a, b, mismatch=2, gap=3, match=-1, border=0)
    end_cells = [(len(a), j) for j in range(len(b) + 1)] + [
        (i, len(b)) for i in range(len(a))
    ]
    return max((-table[i][j], i, j) for i, j in end_cells)


def overlap_alignment(a, b):
    """Return the score, end positions and gapped sequences of the best overlap alignment."""
    table = cost_table(a, b, mismatch=2, gap=3, match=-1, border=0)
    end_cells = [(len(a), j) for j in range(len(b) + 1)] + [
        (i, len(b)) for i in range(len(a))
    ]
    _, i, j = best = max((-table[i][j], i, j) for i, j in end_cells)
    aligned_a = aligned_b = ""
    while i and j:
        moves = [(1, 1, -1 if a[i - 1] == b[j - 1] else 2), (1, 0, 3), (0, 1, 3)]
        da, db = next(
            (x, y) for x, y, cost in moves if table[i - x][j - y] + cost == table[i][j]
        )
        i, j = i - da, j - db
        aligned_a = (a[i] if da else "-") + aligned_a
        aligned_b = (b[j] if db else "-") + aligned_b
    return *best, aligned_a, aligned_b


def within_edits(a, b, max_edits):
    """Return whether the edit distance between ``a`` and ``b`` is at most ``max_edits``."""
    first_diff = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_diff is None:
        return abs(len(a) - len(b)) <= max_edits
    suffix_pairs = (
        (a[first_diff + da :], b[first_diff + db :])
        for da, db in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        within_edits(*pair, max_edits - 1) for pair in suffix_pairs
    )


def close_pairs(seqs, max_edits=2):
    return [
        (
            a,
            b,
            next(
                edits for edits in range(1, max_edits + 1) if within_edits(a, b, edits)
            ),
        )
        for a, b in combinations(sorted(set(seqs)), 2)
        if abs(len(a) - len(b)) <= max_edits and within_edits(a, b, max_edits)
    ]


def longest_increasing_length(values):
    tails = []
    for value in values:
        pos = bisect_left(tails, value)
        tails[pos : pos + 1] = [value]
    return len(tails)


def adjacency(edges):
    """Return the successors and predecessors of every vertex, ignoring self-loops."""
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            successors[src].add(dst)
            predecessors[dst].add(src)
    vertices = successors.keys() | predecessors.keys()
    return [
        {vertex: neighbors[vertex] for vertex in vertices}
        for neighbors in (successors, predecessors)
    ]


def reachable(start, neighbors):
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbors[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def strong_components(edges):
    successors, predecessors = adjacency(edges)
    assignments = {}
    for vertex in sorted(successors):
        if vertex not in assignments:
            members = reachable(vertex, successors) & reachable(vertex, predecessors)
            assignments |= {
                member: (member, vertex, len(members)) for member in members
            }
    return list(assignments.values())


def connected_components(edges):
    return strong_components([*edges, *((dst, src) for src, dst in edges)])


def paths_and_cycles(vertices, successor_of):
    """Return ``(members, is_cycle)`` for each chain; a cycle starts at its smallest vertex."""
    has_predecessor = set(successor_of.values())
    visited = set()
    chains = []
    for start in sorted(
        vertices, key=lambda vertex: (vertex in has_predecessor, vertex)
    ):
        members, vertex = [], start
        while vertex is not None and vertex not in visited:
            visited.add(vertex)
            members.append(vertex)
            vertex = successor_of.get(vertex)
        if members:
            chains.append((members, start in has_predecessor))
    return chains


def unbranched_chains(edges):
    successors, predecessors = adjacency(edges)
    distinct_edges = ((src, dst) for src in successors for dst in successors[src])
    successor_of = {
        src: dst
        for src, dst in distinct_edges
        if len(successors[src]) == len(predecessors[dst]) == 1
    }
    return [
        (vertex, members[0], pos, len(members), is_cycle)
        for members, is_cycle in paths_and_cycles(successors, successor_of)
        for pos, vertex in enumerate(members, 1)
    ]


def clip_tips(edges):
    """Return the iteration that removes each vertex (None if kept) and the remaining edges."""
    edges = {(src, dst) for src, dst in edges if src != dst}
    removed_at = dict.fromkeys(adjacency(edges)[0])
    iteration = 0
    while True:
        successors, predecessors = adjacency(edges)
        tips, iteration = set(), iteration + 1
        for forward, backward in (
            (successors, predecessors),
            (predecessors, successors),
        ):
            for start in (
                start
                for root in forward
                if len(forward[root]) > 1
                for start in forward[root]
            ):
                path = [start]
                while len(path) < 3 and len(forward[path[-1]]) == 1:
                    path += forward[path[-1]]
                if not forward[path[-1]] and all(
                    len(backward[vertex]) == 1 for vertex in path
                ):
                    tips.update(path)
        if not tips:
            return removed_at, edges
        removed_at |= dict.fromkeys(tips, iteration)
        edges = {edge for edge in edges if tips.isdisjoint(edge)}


def unitigs(seqs, k=21, min_depth=3):
    counts = Counter(kmer for seq in seqs for kmer in canonical_kmers(seq, k))
    solid_kmers = {kmer: n for kmer, n in counts.items() if n >= min_depth}
    depth = solid_kmers | {
        reverse_complement(kmer): n for kmer, n in solid_kmers.items()
    }
    successor_of = {}
    for node in depth:
        successors = [node[1:] + base for base in "ACGT" if node[1:] + base in depth]
        if (
            len(successors) == 1
            and sum(base + node[1:] in depth for base in "ACGT") == 1
        ):
            successor_of[node] = successors[0]
    chains = [
        (members[0] + "".join(node[-1] for node in members[1:]), members, is_cycle)
        for members, is_cycle in paths_and_cycles(depth, successor_of)
    ]
    unitig_by_node = {node: unitig for unitig, members, _ in chains for node in members}
    return [
        (unitig, len(members), sum(map(depth.get, members)) / len(members), is_cycle)
        for unitig, members, is_cycle in chains
        if unitig <= unitig_by_node[reverse_complement(members[0])]
    ]
