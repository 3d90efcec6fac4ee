"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text, lower=False):
    text = text or ""
    return re.findall(
        "[^ \t\n\v\f\r]+", text.encode().lower().decode() if lower else text
    )


def remove_repeated_spans(texts, window_size):
    """Return the words of each text with previously seen spans removed, in input order."""
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window_size + 1):
            span = tuple(tokens[start : start + window_size])
            if span in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(span)
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
    return deduplicated


def shingles(text, width):
    tokens = words(text, lower=True)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def similar_groups(rows, width, threshold):
    """Return ``(doc_id, n_shingles, component_id, component_size)`` using all-pairs Jaccard."""
    shingle_sets = [shingles(text, width) for _, text, *_ in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if intersection_size and Fraction(intersection_size, union_size) >= Fraction(
            str(threshold)
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    return [
        (
            row[0],
            len(shingle_set),
            min({rows[n][0] for n in group} - {None}, default=None),
            len(group),
        )
        for row, shingle_set, group in zip(rows, shingle_sets, groups, strict=True)
    ]


def best_fit_fills(lengths, capacity):
    """Return the sorted sequence fill levels from item-by-item best-fit decreasing bin packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + length)
    return sorted(fills)


def capped_targets(sizes, weights, budget_fraction, max_epochs):
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    capped = {}
    while uncapped := [
        source for source in sizes if source not in capped and weights.get(source)
    ]:
        remaining = budget_fraction * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return dict.fromkeys(sizes, 0) | capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return dict.fromkeys(sizes, 0) | capped


def unigram_scores(rows, is_held_out):
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)`` per document."""
    docs = [(row[0], [*words(row[1], lower=True), None]) for row in rows]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in docs
    ]
