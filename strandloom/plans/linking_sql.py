"""DuckDB reference queries for the plans in ``linking``."""

from strandloom.plans.shared_sql import (
    LINKS,
    READS_BY_ID,
    WITH_READ_WINDOWS,
    WITH_ROW_KEYS,
    reverse_complement_sql,
    windows,
)

_ACGT_READS = f"""{READS_BY_ID},
plain AS (
    SELECT read_id, upper(seq) AS seq FROM reads WHERE regexp_full_match(seq, '[ACGTacgt]*'))"""

READ_LINKS = f"""{WITH_ROW_KEYS}, {LINKS}
SELECT src, dst, shared_kmers FROM links
"""

BEST_LINKS = f"""{WITH_ROW_KEYS}, {LINKS},
chosen AS (
    SELECT src AS read_id, dst AS partner_id,
           row_number() OVER (PARTITION BY src ORDER BY shared_kmers DESC, dst)::INT AS place,
           shared_kmers
    FROM (FROM links UNION ALL SELECT dst, src, shared_kmers FROM links) QUALIFY place <= 3)
SELECT *, EXISTS (
    FROM chosen b WHERE b.read_id = a.partner_id AND b.partner_id = a.read_id) AS mutual
FROM chosen a
"""

LINK_OFFSETS = f"""{WITH_READ_WINDOWS},
seeds AS (SELECT * FROM windows JOIN depths USING (kmer) WHERE depth BETWEEN 3 AND 29),
tally AS (
    SELECT a.read_id AS src, b.read_id AS dst, if(a.bases = b.bases, '+', '-') AS strand,
           (a.pos - if(a.bases = b.bases, b.pos, b.size - 21 - b.pos))::INT AS shift,
           count(*) AS votes
    FROM seeds a JOIN seeds b ON a.kmer = b.kmer AND a.read_id < b.read_id GROUP BY ALL)
SELECT *, sum(votes) OVER (PARTITION BY src, dst)::BIGINT AS all_votes FROM tally
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY votes DESC, strand, shift) = 1
    AND votes >= 10
"""

RECRUITED_READS = f"""{WITH_READ_WINDOWS}, {windows("probe_windows", "probe_seqs")},
held AS (
    SELECT * FROM (SELECT DISTINCT read_id, kmer FROM windows)
    QUALIFY count(*) OVER (PARTITION BY kmer) BETWEEN 3 AND 29),
neighbours AS MATERIALIZED (
    SELECT a.read_id AS src, b.read_id AS dst FROM held a JOIN held b USING (kmer)
    GROUP BY ALL HAVING count(*) >= 20),
reached AS (
    SELECT read_id, 0 AS hops FROM windows
    WHERE kmer IN (SELECT kmer FROM probe_windows WHERE kind = 'marker')
    UNION SELECT dst, hops + 1 FROM reached JOIN neighbours ON src = read_id WHERE hops < 5)
SELECT read_id, min(hops) AS hops FROM reached GROUP BY read_id
"""

EXACT_OVERLAPS = f"""WITH {_ACGT_READS},
suffixes AS (
    SELECT read_id, pos, substr(seq, pos + 1) AS suffix, left(suffix, 40) AS opening
    FROM (SELECT *, unnest(range(length(seq) - 39)) AS pos FROM plain)),
repeats AS (SELECT opening FROM suffixes GROUP BY opening HAVING count(DISTINCT read_id) >= 30)
SELECT a.read_id AS src, b.read_id AS dst, max(length(suffix))::INT AS overlap_len,
       (length(b.seq) - max(length(suffix)))::INT AS overhang
FROM (FROM suffixes ANTI JOIN repeats USING (opening)) a JOIN plain b ON opening = left(b.seq, 40)
WHERE a.read_id <> b.read_id AND pos > 0
  AND length(suffix) < length(b.seq) AND starts_with(b.seq, suffix)
GROUP BY a.read_id, b.read_id, b.seq
"""

CONTAINED_READS = f"""WITH {_ACGT_READS},
strands AS (
    SELECT read_id, unnest(['+', '-']) AS strand, unnest([seq, {reverse_complement_sql("seq")}]) AS piece
    FROM plain WHERE length(seq) >= 30),
places AS (
    SELECT read_id AS container_id, seq, unnest(range(1, length(seq) - 28)) AS pos FROM plain)
SELECT read_id, container_id, strand, pos::INT AS pos
FROM strands JOIN places
    ON left(piece, 30) = substr(seq, pos, 30) AND starts_with(substr(seq, pos), piece)
QUALIFY row_number() OVER (
        PARTITION BY read_id ORDER BY length(seq) DESC, container_id, strand, pos) = 1
    AND read_id <> container_id
"""

MINIMIZERS = f"""WITH {windows("windows", "(SELECT DISTINCT long_id, seq FROM long_reads)")},
runs AS (
    SELECT long_id, min((kmer, pos, bases)) OVER run AS smallest FROM windows
    WINDOW run AS (PARTITION BY long_id ORDER BY pos RANGE BETWEEN CURRENT ROW AND 9 FOLLOWING)
    QUALIFY count(*) OVER run = 10)
SELECT DISTINCT long_id, smallest[2]::INT + 1 AS pos, smallest[1] AS kmer,
       if(smallest[1] = smallest[3], '+', '-') AS strand
FROM runs
"""
