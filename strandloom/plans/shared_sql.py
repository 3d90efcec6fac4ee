"""Common table expressions shared by the DuckDB reference queries.

They implement the definitions literally and share no logic with the Spark expressions.
"""

READ_ROWS = """
read_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM dna_reads WHERE seq IS NOT NULL)"""

READS_BY_ID = """
reads AS (SELECT read_id, max(seq) AS seq FROM dna_reads WHERE seq IS NOT NULL GROUP BY read_id)"""

PARSED_LINES = """
split_lines AS (SELECT *, string_split(rtrim(line_text, chr(9)), chr(9)) AS fields FROM read_lines),
parsed_lines AS (
    SELECT file_name, line_no, fields[2] AS seq,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
                THEN TRY_CAST(fields[1] AS BIGINT) END AS read_id,
           CASE WHEN line_text = '' THEN 'no_line'
                WHEN contains(line_text, chr(10)) OR contains(line_text, chr(13)) THEN 'no_line'
                WHEN read_id IS NULL THEN 'bad_id'
                WHEN len(fields) < 2 THEN 'no_sequence' END AS reason
    FROM split_lines)"""

LINE_ROWS = f"""{PARSED_LINES},
read_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM parsed_lines WHERE reason IS NULL)"""

FILTERED_POSTING_LISTS = """
kept_lists AS (
    SELECT kmer, list(read_id ORDER BY read_id) AS read_ids, count(*) AS n_reads
    FROM entries GROUP BY kmer HAVING count(*) BETWEEN 3 AND 29)"""

LINKS = f"""{FILTERED_POSTING_LISTS},
held AS (SELECT DISTINCT kmer, unnest(read_ids) AS read_id FROM kept_lists),
links AS (
    SELECT a.read_id AS src, b.read_id AS dst, count(*) AS shared_kmers
    FROM held a JOIN held b ON a.kmer = b.kmer AND a.read_id < b.read_id GROUP BY ALL)"""


def base_code(base: str) -> str:
    return f"""CASE WHEN {base} IN ('A', 'a') THEN 0 WHEN {base} IN ('C', 'c') THEN 1
                    WHEN {base} IN ('G', 'g') THEN 2 WHEN {base} IN ('T', 't') THEN 3
                    WHEN {base} IN ('N', 'n') THEN 4 ELSE -1 END"""


def reverse_complement_sql(bases: str) -> str:
    return f"translate(reverse({bases}), 'ACGT', 'TGCA')"


def rolling_keys(k: int | str = 15) -> str:
    """Build CTEs that compute the rolling k-mer keys of ``read_rows``.

    Defines ``occurrences`` and ``entries`` (deduplicated per row). Requires WITH RECURSIVE.
    """
    sign_offset = f"{2**63}::HUGEINT"
    int64_range = f"{2**64}::HUGEINT"
    modulus = "(1::HUGEINT << least(4 * k - 4, 64))"
    reduced = f"CASE WHEN pos >= k THEN (v + {int64_range}) % {modulus} ELSE v END"
    code = base_code("substr(seq, pos + 1, 1)")
    return f"""
walk AS (
    SELECT row_no, seq, {k} AS k, 0 AS pos, 0::HUGEINT AS v FROM read_rows
    UNION ALL
    SELECT row_no, seq, k, pos + 1, (4 * ({reduced}) + ({code}) + 9 * {sign_offset}) % {int64_range} - {sign_offset}
    FROM walk WHERE pos + 1 < length(seq)),
occurrences AS (
    SELECT read_rows.* EXCLUDE (seq), pos, v::BIGINT AS kmer
    FROM walk JOIN read_rows USING (row_no) WHERE pos >= k),
entries AS (SELECT DISTINCT * EXCLUDE (pos) FROM occurrences)"""


def windows(cte_name: str, source: str, k: int = 21) -> str:
    """Build a CTE of the sliding windows of ``k`` bases in ``source``.

    Each row has a zero-based ``pos``, the ``bases`` in read orientation and the canonical ``kmer``.
    """
    return f"""
{cte_name} AS (
    SELECT * EXCLUDE (seq), length(seq) AS size, upper(substr(seq, pos + 1, {k})) AS bases,
           least(bases, {reverse_complement_sql("bases")}) AS kmer
    FROM (SELECT *, unnest(range(length(seq) - {k - 1})) AS pos FROM {source})
    WHERE regexp_full_match(substr(seq, pos + 1, {k}), '[ACGTacgt]+'))"""


WITH_ROW_KEYS = f"WITH RECURSIVE {READ_ROWS}, {rolling_keys()}"
WITH_LINE_KEYS = f"WITH RECURSIVE {LINE_ROWS}, {rolling_keys()}"
WITH_ROW_WINDOWS = f"WITH RECURSIVE {READ_ROWS}, {windows('windows', 'read_rows')}"
WITH_READ_WINDOWS = f"""WITH RECURSIVE {READS_BY_ID}, {windows("windows", "reads")},
depths AS (SELECT kmer, count(*) AS depth FROM windows GROUP BY kmer)"""
