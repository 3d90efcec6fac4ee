"""Group near-duplicate documents by the Jaccard similarity of their shingle sets, with full recall.

Identical sets are deduplicated first. The rest are bucketed into cells by their rarest shingles
(prefix filtering), so any two matching sets share at least one cell. Within a cell, an R-tree over
the count vectors bounds each pair's overlap, and the remaining candidates are verified on the full
sets.

Count vectors cannot distinguish long texts, and the number of pairs that share a cell by chance
grows quadratically with the corpus. Matching sets share many cells, so texts are fetched only for
pairs that do.

To avoid comparing all pairs in a large group of near duplicates, a quick pass first verifies only
each set's top candidates, which is enough to connect such a group. It repeats while large groups
keep merging. A final exhaustive pass verifies every remaining candidate pair whose sets are still
in different components.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.llm import words
from strandloom.llm.count_tree import (
    N_GROUPS,
    Boxes,
    meets_jaccard_threshold,
    find_candidate_pairs,
)
from strandloom.llm.documents import doc_key, select_keyed_texts, row_struct
from strandloom.llm.shingles import (
    SimilarityConfig,
    build_shingle_profiles,
    shingle_sets,
)
from strandloom.operators.components import component_labels
from strandloom.operators.joins import lookup, materialize_for_lookup
from strandloom.operators.skew import Expansion, Salting
from strandloom.sources.scratch import Stored, materialize, tidy

DEFAULT_SIMILARITY = SimilarityConfig()

# Sets that share a shingle are hashed into pages of about this size. A cell holds one or two pages.
PAGE_SETS = 256

_MAX_QUICK_CANDIDATES = 3

# The exhaustive pass replicates a set once per open page of its shingle. Up to this many is cheap.
_SMALL_GROUP_PAGES = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    page_sets: int = PAGE_SETS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    Each group is a connected component of matching documents, identified by its smallest id. A
    text with no words matches nothing. See ``documents`` for other edge cases.
    """
    return _assign_components(docs, similarity, page_sets).selectExpr(
        "doc.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    page_sets: int = PAGE_SETS,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicate_groups`` component."""
    canonical_keys = (
        _assign_components(docs, similarity, page_sets)
        .where("doc = first")
        .select("doc")
    )
    canonical_docs = docs.select(doc_key(), row_struct()).join(
        canonical_keys, "doc", "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc"]).select("row.*")


@tidy
def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, page_sets: int
) -> DataFrame:
    """Return ``(doc, size, first, component_size)`` for every row.

    ``first`` is the component's smallest document key, with null ids sorted last.
    """
    texts = select_keyed_texts(docs)
    profiles = build_shingle_profiles(texts, similarity).withColumn(
        "id", F.monotonically_increasing_id()
    )
    rows = materialize(profiles).df
    first_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc"))
    sets = materialize(
        rows.where("size > 0")
        .groupBy("digest")
        .agg(
            first_doc.alias("doc"),
            F.count("*").alias("n_rows"),
            F.min("id").alias("id"),
        )
    ).df
    labels = _label_set_components(
        _deduplicate_profiles(rows, sets), texts, similarity, page_sets
    )
    members = materialize(
        _with_labels(sets.select("id", "digest", "doc", "n_rows"), labels)
    ).df
    components = members.groupBy("label").agg(
        first_doc.alias("first"), F.sum("n_rows").alias("total")
    )
    set_components = lookup(members.select("digest", "label"), components, "label")
    assignments = lookup(
        rows.select("doc", "size", "digest"), set_components, "digest", "left"
    ).selectExpr(
        "doc",
        "size",
        "coalesce(first, doc) AS first",
        "coalesce(total, 1) AS component_size",
    )
    return materialize(assignments).df


def _deduplicate_profiles(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep each set's canonical profile, reusing the materialized rows if duplicates are few."""
    duplicated_sets = sets.where("n_rows > 1").selectExpr("digest", "id AS set_id")
    with_set_ids = lookup(rows.select("digest", "id"), duplicated_sets, "digest")
    duplicates = materialize(with_set_ids.where("id != set_id").select("id"))
    return materialize_for_lookup(
        rows.where("size > 0").join(duplicates.join_side(), "id", "anti"), duplicates
    )


def _label_set_components(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, page_sets: int
) -> Stored:
    """Return ``(id, label)`` for sets that have a match, with one label per connected component."""
    entries = _shared_prefix_entries(sets, similarity).df
    points = sets.select("id", "size", "counts")
    page_key = F.xxhash64(
        "shingle", "salt", _assign_page(F.ceil(F.col("n_sets") / page_sets))
    )

    def update_labels(labels: Stored | None, candidates: DataFrame) -> Stored:
        """Verify candidates and merge their components. Reuse existing labels if none match."""
        edges = _verified(candidates, sets, texts, similarity)
        if labels is None:
            return component_labels(edges)
        stored_edges = materialize(edges)
        return (
            component_labels(stored_edges.df.union(labels.df))
            if stored_edges.rows
            else labels
        )

    labels, labelled = None, entries.withColumn("label", F.col("id"))
    while True:
        paged = labelled.select("id", "reach", "label", page_key.alias("cell")).join(
            points, "id"
        )
        best_matches = _search_candidates(paged, similarity, best_only=True)
        previous_labels, labels = labels, update_labels(
            labels, _select_top_candidates(best_matches, page_sets)
        )
        labelled = materialize(_with_labels(entries, labels)).df
        layouts = materialize(
            _page_layouts(labelled, page_sets), most_open=F.max("n_open")
        )
        if (
            labels is previous_labels
            or (layouts.metrics["most_open"] or 0) <= _SMALL_GROUP_PAGES
        ):
            break
    unresolved = _cross_label_cells(labelled, layouts).join(points, "id")
    return update_labels(
        labels,
        _filter_by_cooccurrence(
            _search_candidates(unresolved, similarity, best_only=False)
        ),
    )


def _shared_prefix_entries(sets: DataFrame, similarity: SimilarityConfig) -> Stored:
    """Return ``(shingle, salt, n_sets, id, reach)`` for prefix shingles that can yield a match.

    ``reach`` is the number of shingles in the set from this one onward, plus the set's margin. It
    bounds the overlap with any set that shares at most that margin of earlier shingles, and
    therefore the size of such a match. Entries with no other set of compatible size are dropped.
    Hot shingles skip this filter, and their ``n_sets`` is counted per salt.
    """
    ratio = similarity.ratio
    margin = similarity.margin
    reach_sql = (
        f"size - greatest(rank - size * {margin.numerator} DIV {margin.denominator}, 0)"
    )
    ratio_terms_sum = ratio.numerator + ratio.denominator
    max_match_size = F.expr(f"reach * {ratio_terms_sum} DIV {ratio.numerator} - size")

    def explode_prefixes(profiles: DataFrame) -> DataFrame:
        exploded = profiles.select(
            "id", "size", F.posexplode("prefix").alias("rank", "shingle")
        )
        return exploded.selectExpr("shingle", "id", "size", f"{reach_sql} AS reach")

    salting = Salting.plan(Expansion(sets, explode_prefixes), ["shingle"])
    regular_entries, hot_entries = salting.separate(explode_prefixes(sets))
    size_window = Window.partitionBy("shingle").orderBy("size")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    can_match_larger = F.lead("size").over(size_window) <= max_match_size
    can_match_smaller = F.max(max_match_size).over(preceding_window) >= F.col("size")
    size_filtered = regular_entries.withColumns(
        {
            "salt": F.lit(0),
            "n_sets": F.count("*").over(full_window),
            "fits": can_match_larger | can_match_smaller,
        }
    ).where("fits")
    sets_per_salt = F.count("*").over(Window.partitionBy("shingle", "salt"))
    salted = salting.split(hot_entries).withColumn("n_sets", sets_per_salt)
    return materialize(size_filtered.drop("fits").unionByName(salted).drop("size"))


def _page_layouts(entries: DataFrame, page_sets: int) -> DataFrame:
    """Return ``(shingle, main_label, n_main, n_open)`` for shingles that span several components.

    The sets in a shingle's largest component fill the main pages, which need not be compared with
    each other. The rest fill the open pages, which are numbered first and compared with every page.
    """
    return (
        entries.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "label")).alias("main"),
            F.sum("count").alias("total"),
        )
        .where("total > main.count")
        .selectExpr(
            "shingle",
            "main.label AS main_label",
            f"ceil(main.count / {page_sets}) AS n_main",
            f"ceil((total - main.count) / {page_sets}) AS n_open",
        )
    )


def _cross_label_cells(entries: DataFrame, layouts: Stored) -> DataFrame:
    """Assign cells so that any two sets with a common shingle and different labels share a cell."""
    is_open = F.col("label") != F.col("main_label")
    n_open = F.col("n_open")
    page = F.when(is_open, _assign_page(n_open)).otherwise(
        n_open + _assign_page(F.col("n_main"))
    )
    n_compared_pages = F.when(is_open, n_open + F.col("n_main")).otherwise(n_open)
    cell = F.xxhash64("shingle", F.least("page", "met"), F.greatest("page", "met"))
    return (
        lookup(entries, layouts, "shingle")
        .withColumns(
            {"page": page, "met": F.explode(F.sequence(F.lit(0), n_compared_pages - 1))}
        )
        .where("page != met")
        .select("id", "reach", "label", cell.alias("cell"))
    )


def _assign_page(n_pages: Column) -> Column:
    """Hash sets to pages independently per shingle, so within-page matches span a whole group."""
    return F.pmod(F.xxhash64("shingle", "id"), n_pages)


def _with_labels(rows: DataFrame, labels: Stored) -> DataFrame:
    joined = rows.join(labels.join_side(), "id", "left")
    return joined.withColumn("label", F.coalesce("label", "id"))


def _search_candidates(
    points: DataFrame, similarity: SimilarityConfig, best_only: bool
) -> DataFrame:
    """Return the ``(src, dst, bound)`` candidates that pass R-tree pruning in each cell.

    With ``best_only``, keep only the best candidate per ``src`` and cell. ``margin`` is the smaller
    set's margin, and ``n_sets`` is the number of sets in the cell.
    """
    ratio = similarity.ratio
    margin = similarity.margin

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            ids, size, reach, cell, label = (
                batch[name].to_numpy()
                for name in ("id", "size", "reach", "cell", "label")
            )
            counts = words.raw_bytes(batch["counts"])[0].reshape(-1, N_GROUPS)
            _, cell_index, n_sets = np.unique(
                cell, return_inverse=True, return_counts=True
            )
            candidates = find_candidate_pairs(
                Boxes.of_points(counts, size, reach, cell_index, label), ratio
            )
            for left, right, bound in (
                [_select_best_matches(candidates, len(ids))]
                if best_only
                else candidates
            ):
                min_size = np.minimum(size[left], size[right])
                yield pa.record_batch(
                    {
                        "src": ids[left],
                        "dst": ids[right],
                        "bound": bound,
                        "margin": min_size * margin.numerator // margin.denominator,
                        "n_sets": n_sets[cell_index[left]],
                    }
                )

    sorted_points = points.repartition("cell").sortWithinPartitions(
        "cell", "size", "counts", "id"
    )
    schema = "src BIGINT, dst BIGINT, bound DOUBLE, margin BIGINT, n_sets BIGINT"
    return sorted_points.mapInArrow(search_partition, schema)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell is split across batches. The input must be sorted by cell."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = words.find_run_starts(rows["cell"].to_numpy())[-1]
        pending = [rows.slice(last_cell_start)]
        if last_cell_start:
            yield rows.slice(0, last_cell_start)
    yield from pending


def _select_best_matches(
    candidates: Iterable[tuple], n_points: int
) -> tuple[np.ndarray, ...]:
    best_matches = np.zeros(n_points, np.int64)
    best_bounds = np.zeros(n_points)
    for left, right, bound in candidates:
        for src, dst in ((left, right), (right, left)):
            np.maximum.at(best_bounds, src, bound)
            is_best = bound == best_bounds[src]
            best_matches[src[is_best]] = dst[is_best]
    matched = np.flatnonzero(best_bounds)
    return matched, best_matches[matched], best_bounds[matched]


def _select_top_candidates(best_matches: DataFrame, page_sets: int) -> DataFrame:
    """Select each set's top candidates from its best matches (at most one per prefix shingle).

    A near duplicate is the best match for many shingles, unless its group is so large that each
    page yields a different one.
    """
    pair_stats = (
        best_matches.repartition("src")
        .groupBy("src", "dst", "margin")
        .agg(
            F.max("bound").alias("bound"),
            F.count("*").alias("n_offers"),
            F.count_if(2 * F.col("n_sets") > page_sets).alias("n_paged"),
        )
        .withColumn("n_paged", F.sum("n_paged").over(Window.partitionBy("src")))
    )
    likely_pairs = pair_stats.where("2 * greatest(n_offers, n_paged) > margin")
    rank_window = Window.partitionBy("src").orderBy(
        F.desc("bound"), F.xxhash64("src", "dst")
    )
    ranked = likely_pairs.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= _MAX_QUICK_CANDIDATES)


def _filter_by_cooccurrence(candidates: DataFrame) -> DataFrame:
    """Keep pairs that are candidates in more than ``margin`` cells, as every true match is."""
    pair_key = (
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    )
    return candidates.groupBy(*pair_key, "margin").count().where("count > margin")


def _verified(
    candidates: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose full shingle sets meet the Jaccard threshold.

    Each text is sent only once per batch.
    """
    width, ratio = similarity.width, similarity.ratio

    def verify_batch(batch: pa.Table, batch_texts: pa.Table) -> pa.Table:
        shingles_by_id = {}
        for block in words.iter_blocks(batch_texts.to_batches()):
            block_sets = shingle_sets(block["text"], width)
            shingles_by_id.update(zip(block["id"].to_pylist(), block_sets, strict=True))
        sides = (
            [shingles_by_id[set_id] for set_id in batch[name].to_pylist()]
            for name in ("src", "dst")
        )
        overlap_stats = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left) + len(right),
            )
            for left, right in zip(*sides, strict=True)
        ]
        return batch.select(["src", "dst"]).filter(
            meets_jaccard_threshold(*np.array(overlap_stats).T, ratio)
        )

    undirected = candidates.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    pairs = materialize(undirected.distinct())
    if not pairs.rows:
        return pairs.df
    batched_pairs = materialize(_assign_batches(pairs)).df
    endpoints = batched_pairs.selectExpr(
        "batch", "explode(array(src, dst)) AS id"
    ).distinct()
    required_docs = materialize(sets.select("id", "doc").join(endpoints, "id"))
    required_texts = texts.join(required_docs.join_side(), "doc").select(
        "batch", "id", "text"
    )
    texts_by_batch = (
        required_texts.repartition("batch")
        .dropDuplicates(["batch", "id"])
        .groupBy("batch")
    )
    return (
        batched_pairs.groupBy("batch")
        .cogroup(texts_by_batch)
        .applyInArrow(verify_batch, "src BIGINT, dst BIGINT")
    )


def _assign_batches(pairs: Stored) -> DataFrame:
    """Return ``(src, dst, batch)``, keeping few texts per batch even when they form many pairs.

    Texts in a near-duplicate cluster mostly have the same maximum ``dst``, their ``hub``. Each
    hub's pairs are split into tiles with about one page of texts on each side.
    """
    with_hub = pairs.df.withColumn("hub", F.max("dst").over(Window.partitionBy("src")))
    sides = ("src", "dst")
    page_counts = (
        F.ceil(F.count_distinct(side) / PAGE_SETS).alias(f"{side}_pages")
        for side in sides
    )
    tile = F.xxhash64(
        "hub", *(F.pmod(F.xxhash64(side), F.col(f"{side}_pages")) for side in sides)
    )
    batch = F.pmod(tile, F.lit(pairs.task_count(PAGE_SETS))).alias("batch")
    return lookup(with_hub, with_hub.groupBy("hub").agg(*page_counts), "hub").select(
        *sides, batch
    )
