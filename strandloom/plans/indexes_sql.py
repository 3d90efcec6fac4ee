"""DuckDB reference queries for the plans in ``indexes``."""

from strandloom.plans.shared_sql import (
    FILTERED_POSTING_LISTS,
    WITH_ROW_KEYS,
    rolling_keys,
)

FULL_POSTINGS = f"""{WITH_ROW_KEYS}
SELECT kmer, list(read_id ORDER BY read_id) AS read_ids, count(*) AS n_reads
FROM entries GROUP BY kmer
"""

POSTING_PAGES = f"""{WITH_ROW_KEYS},
paged AS (
    SELECT kmer, read_id, count(*) OVER (PARTITION BY kmer) AS n_reads,
           (row_number() OVER (PARTITION BY kmer ORDER BY read_id) + 99) // 100 AS page_no
    FROM entries)
SELECT kmer, page_no, list(read_id ORDER BY read_id) AS read_ids, n_reads FROM paged GROUP BY ALL
"""

FILTERED_POSTINGS = f"""{WITH_ROW_KEYS}, {FILTERED_POSTING_LISTS}
SELECT kmer, read_ids, n_reads FROM kept_lists
"""

SAMPLE_POSTINGS = f"""{WITH_ROW_KEYS}
SELECT sample_id, kmer, list(read_id ORDER BY read_id) AS read_ids
FROM entries JOIN dna_samples USING (sample_id)
GROUP BY sample_id, kmer, est_coverage HAVING count(*) > 2 AND count(*) < 3 * est_coverage::BIGINT
"""

MERGED_POSTINGS = f"""{WITH_ROW_KEYS}
SELECT kmer, list(read_id ORDER BY read_id) AS read_ids,
       count(DISTINCT make_timestamp(epoch_us(received_at))::DATE) AS n_days
FROM entries GROUP BY kmer HAVING count(*) BETWEEN 3 AND 29
"""

UPDATED_POSTINGS = f"""WITH RECURSIVE
winners AS (
    SELECT * FROM read_updates WHERE op IN ('put', 'drop')
    QUALIFY row_number() OVER (PARTITION BY read_id ORDER BY changed_at DESC, update_id DESC) = 1),
read_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT read_id, seq FROM dna_reads ANTI JOIN winners USING (read_id)
        UNION ALL SELECT read_id, seq FROM winners WHERE op = 'put')),
{rolling_keys()}, {FILTERED_POSTING_LISTS}
SELECT kmer, read_ids FROM kept_lists
"""

PROBE_MATCHES = f"""WITH RECURSIVE
read_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT read_id, seq FROM dna_reads UNION ALL BY NAME SELECT probe_id, seq FROM probe_seqs)),
{rolling_keys()},
probe_keys AS (
    SELECT probe_id, kmer, count(*) OVER (PARTITION BY probe_id) AS size
    FROM entries WHERE read_id IS NULL),
read_keys AS (SELECT DISTINCT read_id, kmer FROM entries WHERE probe_id IS NULL)
SELECT probe_id, read_id, count(*) AS shared_kmers, count(*) / size AS probe_share
FROM probe_keys JOIN read_keys USING (kmer) GROUP BY probe_id, read_id, size
"""
