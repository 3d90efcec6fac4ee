"""DuckDB reference queries for the plans in ``comparing``."""

from strandloom.plans.shared_sql import (
    WITH_READ_WINDOWS,
    WITH_ROW_WINDOWS,
    reverse_complement_sql,
    windows,
)

_CONTIG_WINDOWS = windows("contig_windows", "ref_contigs")
_CALLED_BASES = "upper(regexp_replace(seq, '[^ACGTacgt]', 'N', 'g'))"

_WITH_PLACEMENTS = f"""{WITH_READ_WINDOWS}, {_CONTIG_WINDOWS},
seeds AS (SELECT * FROM contig_windows QUALIFY count(*) OVER (PARTITION BY kmer) = 1),
tally AS (
    SELECT read_id, contig_id, if(w.bases = s.bases, '+', '-') AS strand,
           s.pos + 1 - if(w.bases = s.bases, w.pos, w.size - 21 - w.pos) AS start_pos,
           count(*) AS votes
    FROM windows w JOIN seeds s USING (kmer) GROUP BY ALL),
placements AS (
    SELECT read_id, contig_id, strand, start_pos, coalesce(votes, 0) AS votes
    FROM reads LEFT JOIN tally USING (read_id)
    QUALIFY row_number() OVER (
        PARTITION BY read_id ORDER BY votes DESC, contig_id, strand, start_pos) = 1)"""

READ_PLACEMENTS = f"""{_WITH_PLACEMENTS}
SELECT * FROM placements
"""

CONTIG_DIFFERENCES = f"""{_WITH_PLACEMENTS},
laid AS (
    SELECT contig_id, start_pos,
           if(strand = '+', {_CALLED_BASES}, {reverse_complement_sql(_CALLED_BASES)}) AS letters,
           unnest(range(length(seq))) AS step
    FROM placements JOIN reads USING (read_id) WHERE votes >= 10),
piles AS (
    SELECT contig_id, start_pos + step AS pos, letters[step + 1] AS read_base,
           count(*) AS n_agreeing,
           sum(count(*)) OVER (PARTITION BY contig_id, pos)::BIGINT AS n_reads
    FROM laid WHERE read_base <> 'N' GROUP BY contig_id, pos, read_base),
draft AS (
    SELECT contig_id, unnest(range(1, length(seq) + 1)) AS pos,
           unnest(string_split({_CALLED_BASES}, '')) AS draft_base
    FROM ref_contigs)
SELECT contig_id, pos, draft_base, read_base, n_agreeing, n_reads
FROM piles JOIN draft USING (contig_id, pos)
WHERE read_base <> draft_base AND n_agreeing >= 4 AND 5 * n_agreeing >= 4 * n_reads
"""

TAXON_PROFILES = f"""{WITH_ROW_WINDOWS}, {_CONTIG_WINDOWS},
marks AS (
    SELECT kmer, min(taxon) AS taxon FROM contig_windows
    GROUP BY kmer HAVING count(DISTINCT taxon) = 1),
leaders AS (
    SELECT row_no, taxon FROM windows JOIN marks USING (kmer) GROUP BY row_no, taxon
    QUALIFY rank() OVER (PARTITION BY row_no ORDER BY count(DISTINCT kmer) DESC) = 1),
assigned AS (SELECT row_no, min(taxon) AS taxon FROM leaders GROUP BY row_no HAVING count(*) = 1)
SELECT sample_id, taxon, count(*) AS n_reads,
       count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS share
FROM read_rows LEFT JOIN assigned USING (row_no) GROUP BY sample_id, taxon
"""

CONTIG_SUPPORT = f"""{WITH_ROW_WINDOWS}, {_CONTIG_WINDOWS},
depths AS (SELECT kmer, count(*) AS depth FROM windows GROUP BY kmer),
covered AS (
    SELECT contig_id, pos, coalesce(depth, 0) AS depth
    FROM contig_windows LEFT JOIN depths USING (kmer)),
weak AS (
    SELECT contig_id, pos - row_number() OVER (PARTITION BY contig_id ORDER BY pos) AS run
    FROM covered WHERE depth < 3),
weak_runs AS (SELECT contig_id, count(*) AS size FROM weak GROUP BY contig_id, run)
SELECT contig_id, count(depth) AS n_kmers, count(*) FILTER (depth >= 3) AS n_supported,
       avg(depth) AS mean_depth,
       (SELECT coalesce(max(size), 0) FROM weak_runs
        WHERE contig_id = c.contig_id) AS longest_unsupported
FROM ref_contigs c LEFT JOIN covered USING (contig_id) GROUP BY c.contig_id
"""

SAMPLE_SIMILARITIES = f"""{WITH_ROW_WINDOWS},
depths AS (
    SELECT sample_id, kmer, count(*) AS depth FROM windows
    WHERE sample_id IS NOT NULL GROUP BY ALL),
sizes AS (SELECT sample_id, count(*) AS kmers, sum(depth) AS weight FROM depths GROUP BY sample_id),
common AS (
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS kmers,
           sum(least(a.depth, b.depth)) AS weight
    FROM depths a JOIN depths b ON a.kmer = b.kmer AND a.sample_id < b.sample_id GROUP BY ALL)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, coalesce(c.kmers, 0) AS shared_kmers,
       coalesce(c.kmers / (a.kmers + b.kmers - c.kmers), 0) AS jaccard,
       coalesce(c.weight / (a.weight + b.weight - c.weight), 0) AS weighted_jaccard
FROM sizes a JOIN sizes b ON a.sample_id < b.sample_id
LEFT JOIN common c ON c.sample_a = a.sample_id AND c.sample_b = b.sample_id
"""

COHORT_KMERS = f"""{WITH_ROW_WINDOWS}
SELECT kmer, min(cohort) AS cohort, list_sort(list(DISTINCT sample_id)) AS sample_ids,
       count(DISTINCT row_no) AS n_reads
FROM windows JOIN dna_samples s USING (sample_id) WHERE s.cohort IS NOT NULL
GROUP BY kmer HAVING count(DISTINCT s.cohort) = 1 AND count(DISTINCT sample_id) >= 2
"""
