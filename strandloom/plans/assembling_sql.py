"""DuckDB reference queries for the plans in ``assembling``."""

from strandloom.plans.shared_sql import WITH_READ_WINDOWS, reverse_complement_sql

DE_BRUIJN_NODES = f"""{WITH_READ_WINDOWS},
strands AS (SELECT unnest([kmer, {reverse_complement_sql("kmer")}]) AS node FROM depths WHERE depth >= 3),
exits AS (
    SELECT left(node, 20) AS junction, string_agg(node[21], '' ORDER BY node) AS letters
    FROM strands GROUP BY ALL),
entrances AS (
    SELECT right(node, 20) AS junction, string_agg(node[1], '' ORDER BY node) AS letters
    FROM strands GROUP BY ALL)
SELECT kmer, depth,
       coalesce(exits.letters, '') AS next_bases,
       coalesce(entrances.letters, '') AS prev_bases
FROM depths
LEFT JOIN exits ON exits.junction = right(kmer, 20)
LEFT JOIN entrances ON entrances.junction = left(kmer, 20)
WHERE depth >= 3
"""

VARIANT_SITES = f"""{WITH_READ_WINDOWS}
SELECT left(kmer, 10) || 'N' || right(kmer, 10) AS context,
       string_agg(kmer[11], '' ORDER BY kmer) AS alleles,
       list(depth ORDER BY kmer) AS depths,
       1 - max(depth) / sum(depth) AS minor_share
FROM depths WHERE depth BETWEEN 3 AND 29
GROUP BY context HAVING count(*) >= 2
"""

CONTIG_STATISTICS = """WITH ranked AS (
    SELECT length(seq) AS size,
           row_number() OVER longest_first AS place,
           2 * sum(size) OVER longest_first >= sum(size) OVER () AS past_half
    FROM ref_contigs WHERE seq <> ''
    WINDOW longest_first AS (ORDER BY length(seq) DESC, contig_id))
SELECT count(*) AS n_contigs, coalesce(sum(size), 0)::BIGINT AS total_length, max(size) AS longest,
       max(size) FILTER (past_half) AS n50, min(place) FILTER (past_half) AS l50
FROM ranked
"""
