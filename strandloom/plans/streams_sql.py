"""DuckDB reference queries for the output of the ``streams`` plans after all input is processed."""

from strandloom.plans.shared_sql import (
    FILTERED_POSTING_LISTS,
    WITH_LINE_KEYS,
    WITH_ROW_KEYS,
    WITH_ROW_WINDOWS,
    windows,
)

_SEQUENCED_UTC = "make_timestamp(epoch_us(sequenced_at))"

LINE_POSTINGS = f"""{WITH_LINE_KEYS}, {FILTERED_POSTING_LISTS}
SELECT kmer, read_ids FROM kept_lists
"""

LATEST_CALLS = """
SELECT read_id, seq, sample_id, sequenced_at,
       min(received_at) OVER (PARTITION BY read_id) AS first_received_at,
       count(*) OVER (PARTITION BY read_id) AS n_deliveries
FROM dna_reads WHERE seq <> ''
QUALIFY row_number() OVER (
    PARTITION BY read_id
    ORDER BY sequenced_at DESC NULLS LAST, seq DESC, sample_id DESC NULLS LAST) = 1
"""

DAILY_SATURATION = f"""{WITH_ROW_KEYS},
arrivals AS (
    SELECT row_no, row_number() OVER (PARTITION BY kmer ORDER BY sequenced_at) AS nth
    FROM entries WHERE sequenced_at IS NOT NULL),
daily AS (
    SELECT {_SEQUENCED_UTC}::DATE AS run_day, count(*) FILTER (nth = 1) AS n_new,
           count(*) FILTER (nth = 3) AS n_entered, count(*) FILTER (nth = 30) AS n_left
    FROM read_rows LEFT JOIN arrivals USING (row_no)
    WHERE sequenced_at IS NOT NULL GROUP BY run_day)
SELECT *, sum(n_entered - n_left) OVER (ORDER BY run_day)::BIGINT AS index_size FROM daily
"""

HOURLY_YIELD = f"""
SELECT sample_id, date_trunc('hour', {_SEQUENCED_UTC}) AS hour_start, count(*) AS n_reads,
       sum(length(seq))::BIGINT AS n_bases, count(*) FILTER (length(seq) <= 15) AS n_too_short
FROM (SELECT DISTINCT read_id, seq, sample_id, sequenced_at FROM dna_reads)
WHERE seq IS NOT NULL AND sequenced_at IS NOT NULL GROUP BY ALL
"""

PROBE_ALERTS = f"""{WITH_ROW_WINDOWS}, {windows("probe_windows", "probe_seqs")}
SELECT read_id, sample_id, received_at, list_sort(list(DISTINCT probe_id)) AS probe_ids,
       count(DISTINCT kmer) AS n_hits
FROM windows JOIN probe_windows USING (kmer) WHERE kind IN ('adapter', 'vector')
GROUP BY row_no, read_id, sample_id, received_at
"""
