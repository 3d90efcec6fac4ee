"""DuckDB reference queries for the plans in ``quality``."""

import string

from strandloom.plans.shared_sql import (
    READ_ROWS,
    WITH_READ_WINDOWS,
    WITH_ROW_WINDOWS,
    reverse_complement_sql,
)

_WITH_SPECTRA = f"""{WITH_ROW_WINDOWS},
spectra AS MATERIALIZED (
    SELECT sample_id, depth, count(*) AS n_kmers
    FROM (SELECT sample_id, count(*) AS depth FROM windows GROUP BY sample_id, kmer)
    GROUP BY ALL)"""

_LETTERS = """
letters AS (
    SELECT *, substr(seq, place + 1, 1) AS letter
    FROM (SELECT *, unnest(range(length(seq))) AS place FROM reads))"""

_ASCII_UPPER = f"translate(seq, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"

KMER_SPECTRA = f"""{_WITH_SPECTRA}
SELECT *, sum(depth * n_kmers) OVER (PARTITION BY sample_id ORDER BY depth)
          / sum(depth * n_kmers) OVER (PARTITION BY sample_id) AS window_share
FROM spectra
"""

COVERAGE_ESTIMATES = f"""{_WITH_SPECTRA},
figures AS (
    SELECT sample_id, est_coverage,
           (SELECT depth FROM spectra WHERE sample_id = s.sample_id AND depth >= 3
            ORDER BY n_kmers DESC, depth LIMIT 1) AS peak_depth,
           (SELECT sum(depth * n_kmers) FROM spectra
            WHERE sample_id = s.sample_id AND depth >= 3) AS solid,
           (SELECT sum(depth * n_kmers) FROM spectra WHERE sample_id = s.sample_id) AS total,
           (SELECT sum(len(regexp_extract_all(seq, '[ACGTacgt]'))) FROM read_rows
            WHERE sample_id = s.sample_id) AS n_bases
    FROM dna_samples s)
SELECT sample_id, peak_depth, (solid // peak_depth)::BIGINT AS genome_size,
       peak_depth * n_bases / total AS base_coverage,
       CASE WHEN est_coverage > 0 THEN base_coverage / est_coverage END AS coverage_ratio
FROM figures
"""

DEPTH_MIXTURES = f"""{_WITH_SPECTRA},
observed AS (
    SELECT sample_id, depth - 1 AS x, n_kmers AS n
    FROM spectra WHERE sample_id IS NOT NULL AND depth < 30),
fit(sample_id, step, total, error_weight, error_rate, true_weight, true_rate) AS (
    SELECT sample_id, 0, sum(n), 0.5::DOUBLE, 0.1::DOUBLE, 0.5::DOUBLE, 9::DOUBLE
    FROM observed GROUP BY sample_id
    UNION ALL
    SELECT sample_id, step + 1, total,
           sum(errors) / total, if(sum(errors) > 0, sum(x * errors) / sum(errors), error_rate),
           sum(truths) / total, if(sum(truths) > 0, sum(x * truths) / sum(truths), true_rate)
    FROM (SELECT *, error_weight * exp(-error_rate) * pow(error_rate, x) AS e,
                 true_weight * exp(-true_rate) * pow(true_rate, x) AS t,
                 n * e / (e + t) AS errors, n * t / (e + t) AS truths
          FROM fit JOIN observed USING (sample_id) WHERE step < 20)
    GROUP BY sample_id, step, total, error_rate, true_rate)
SELECT sample_id, total::BIGINT AS n_kmers, error_weight AS error_share,
       error_rate + 1 AS error_depth, true_rate + 1 AS true_depth
FROM fit WHERE step = 20
"""

READ_ABUNDANCES = f"""{WITH_READ_WINDOWS}
SELECT read_id, count(depth) AS n_kmers, min(depth) AS min_depth,
       list(depth ORDER BY depth)[(count(*) + 1) // 2] AS median_depth, max(depth) AS max_depth,
       count(*) FILTER (depth < 3) AS n_weak, count(*) FILTER (depth >= 30) AS n_repeat
FROM reads LEFT JOIN windows USING (read_id) LEFT JOIN depths USING (kmer) GROUP BY read_id
"""

MASKED_READS = f"""{WITH_READ_WINDOWS}, {_LETTERS},
hidden AS (
    SELECT DISTINCT read_id, unnest(range(pos, pos + 21)) AS place, true AS masked
    FROM windows JOIN depths USING (kmer) WHERE depth >= 30),
flagged AS (
    SELECT read_id, place, letter, masked,
           lag(masked) OVER (PARTITION BY read_id ORDER BY place) AS after_masked
    FROM letters LEFT JOIN hidden USING (read_id, place))
SELECT read_id,
       coalesce(string_agg(if(masked, 'N', letter), '' ORDER BY place), '') AS masked_seq,
       count(masked) AS n_masked, count(masked) FILTER (after_masked IS NULL) AS n_stretches
FROM reads LEFT JOIN flagged USING (read_id) GROUP BY read_id
"""

CORRECTED_READS = f"""{WITH_READ_WINDOWS}, {_LETTERS},
solid AS (SELECT unnest([kmer, {reverse_complement_sql("kmer")}]) AS bases FROM depths WHERE depth >= 3),
covered AS (
    SELECT read_id, unnest(range(pos, pos + 21)) AS place
    FROM windows SEMI JOIN solid USING (bases)),
trials AS (
    SELECT *, unnest(range(greatest(place - 20, 0), least(place, length(seq) - 21) + 1)) AS pos
    FROM (SELECT *, unnest(['A', 'C', 'G', 'T']) AS base
          FROM letters ANTI JOIN covered USING (read_id, place))),
passing AS (
    SELECT read_id, place, base FROM trials GROUP BY ALL
    HAVING bool_and(translate(
        substr(left(seq, place) || base || substr(seq, place + 2), pos + 1, 21), 'acgt', 'ACGT'
    ) IN (FROM solid))),
fixes AS (SELECT read_id, place, min(base) AS base FROM passing GROUP BY ALL HAVING count(*) = 1)
SELECT read_id,
       coalesce(string_agg(coalesce(base, letter), '' ORDER BY place), '') AS corrected_seq,
       count(base) AS n_corrected
FROM reads LEFT JOIN letters USING (read_id) LEFT JOIN fixes USING (read_id, place) GROUP BY read_id
"""

TRIMMED_READS = f"""WITH {READ_ROWS},
adapters AS (
    SELECT {_ASCII_UPPER} AS adapter FROM probe_seqs WHERE kind = 'adapter' AND length(seq) >= 12),
rests AS (
    SELECT row_no, place, substr(letters, place + 1) AS rest
    FROM (SELECT row_no, {_ASCII_UPPER} AS letters, unnest(range(length(seq) - 11)) AS place
          FROM read_rows)),
cuts AS (
    SELECT row_no, min(place) AS cut FROM rests JOIN adapters ON left(rest, 12) = left(adapter, 12)
    WHERE starts_with(rest, adapter) OR starts_with(adapter, rest) GROUP BY row_no),
steps AS (
    SELECT *, coalesce(cut, length(seq)) AS unadapted,
           CASE WHEN length(quals) = length(seq)
                THEN coalesce(list_max([i FOR i IN range(1, unadapted + 1)
                                        IF unicode(substr(quals, i, 1)) >= 53]), 0)
                ELSE unadapted END AS called,
           regexp_replace(left(seq, called), '[Aa]{{10,}}$', '') AS trimmed_seq
    FROM read_rows LEFT JOIN cuts USING (row_no))
SELECT read_id, trimmed_seq, length(seq) - length(trimmed_seq) AS n_removed,
       cut IS NOT NULL AS had_adapter
FROM steps WHERE length(trimmed_seq) >= 16
"""
