"""DuckDB reference queries for the plans in ``counting``."""

from strandloom.plans.shared_sql import (
    READ_ROWS,
    WITH_ROW_KEYS,
    WITH_ROW_WINDOWS,
    base_code,
    rolling_keys,
    windows,
)

BASE_CODE_PROFILE = f"""
SELECT pos::INT AS pos, {base_code("substr(seq, pos, 1)")} AS code, count(*) AS n_bases,
       count(*) / sum(count(*)) OVER (PARTITION BY pos) AS share
FROM (SELECT seq, unnest(range(1, length(seq) + 1)) AS pos FROM dna_reads) GROUP BY pos, code
"""

KEY_OCCURRENCES = f"""{WITH_ROW_KEYS}
SELECT read_id, pos, kmer FROM occurrences
"""

WIDE_KEYS = f"""WITH RECURSIVE {READ_ROWS}, {rolling_keys(21)}
SELECT read_id, kmer FROM entries
"""

KEY_COUNTS = f"""{WITH_ROW_KEYS}
SELECT kmer, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_reads,
       count(DISTINCT read_id) AS n_ids
FROM occurrences GROUP BY kmer
"""

BAND_TOTALS = f"""{WITH_ROW_KEYS},
sizes AS (
    SELECT count(*) AS n,
           CASE WHEN n <= 2 THEN 'rare' WHEN n < 30 THEN 'kept' ELSE 'repeat' END AS band
    FROM entries GROUP BY kmer)
SELECT band, count(n) AS n_keys, coalesce(sum(n), 0)::BIGINT AS n_entries,
       coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_pairs, coalesce(max(n), 0) AS max_size
FROM (VALUES ('rare'), ('kept'), ('repeat')) bands(band) LEFT JOIN sizes USING (band)
GROUP BY band
"""

PARAMETER_SWEEP = f"""WITH RECURSIVE
read_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, seq, kmer_size
    FROM dna_reads
    JOIN (SELECT DISTINCT kmer_size FROM param_sets) ON kmer_size BETWEEN 1 AND length(seq)),
{rolling_keys("kmer_size")},
sizes AS (SELECT kmer_size, count(*) AS n FROM entries GROUP BY kmer_size, kmer),
sorted_out AS (
    SELECT param_id, n, n > min_list_size AND n < 3 * est_coverage::BIGINT AS kept
    FROM param_sets LEFT JOIN sizes USING (kmer_size) WHERE kmer_size >= 1)
SELECT param_id, count(n) AS n_keys, count(n) FILTER (kept) AS n_kept,
       coalesce(sum(n) FILTER (kept), 0)::BIGINT AS kept_entries
FROM sorted_out GROUP BY param_id
"""

EXACT_KMER_COUNTS = f"""WITH {READ_ROWS}, {windows("windows", "read_rows", 15)},
counted AS (
    SELECT bases, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_reads,
           [(strpos('ACGT', bases[i]) - 1) << (2 * (15 - i)) FOR i IN range(1, 16)] AS terms
    FROM windows GROUP BY bases)
SELECT list_sum(terms)::BIGINT AS kmer, bases, n_occurrences, n_reads FROM counted
"""

CANONICAL_KMER_COUNTS = f"""{WITH_ROW_WINDOWS}
SELECT kmer, count(*) AS n_occurrences, count(*) FILTER (bases = kmer) AS n_forward,
       count(*) FILTER (
           length(quals) = size
           AND list_min([unicode(substr(quals, pos + i, 1)) - 33 FOR i IN range(1, 22)]) >= 20
       ) AS n_trusted
FROM windows GROUP BY kmer HAVING count(*) >= 2
"""

MOST_WIDESPREAD_KMERS = f"""{WITH_ROW_WINDOWS}
SELECT kmer, row_number() OVER (ORDER BY count(DISTINCT row_no) DESC, kmer)::INT AS place,
       count(DISTINCT row_no) AS n_reads, count(DISTINCT sample_id) AS n_samples
FROM windows GROUP BY kmer QUALIFY place <= 100
"""
