"""DuckDB reference queries for the plans in ``intake``."""

from strandloom.plans.shared_sql import (
    FILTERED_POSTING_LISTS,
    LINKS,
    PARSED_LINES,
    WITH_LINE_KEYS,
)

KMER_INDEX_LINES = f"""{WITH_LINE_KEYS}, {FILTERED_POSTING_LISTS}
SELECT kmer, '(' || kmer || ',[' || array_to_string(read_ids, ', ') || '])' AS value
FROM kept_lists
"""

INGESTED_READS = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, read_id, seq FROM parsed_lines WHERE reason IS NULL
"""

LINE_VALIDATION_COUNTS = f"""WITH {PARSED_LINES},
clashing AS (
    SELECT read_id FROM parsed_lines WHERE reason IS NULL
    GROUP BY read_id HAVING count(DISTINCT seq) > 1)
SELECT file_name,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN read_id IN (FROM clashing) THEN 'id_conflict'
            WHEN length(seq) <= 15 THEN 'too_short'
            WHEN regexp_matches(seq, '[^ACGTNacgtn]') THEN 'odd_letter'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM parsed_lines GROUP BY file_name, verdict
"""

RENUMBERED_LINES = """
SELECT row_number() OVER (ORDER BY file_name, line_no) AS new_id, file_name, line_no,
       fields[1] AS old_name, new_id || chr(9) || fields[2] AS value
FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM read_lines)
WHERE NOT contains(line_text, chr(10)) AND NOT contains(line_text, chr(13))
  AND regexp_matches(fields[2], '^[ACGTNacgtn]')
"""

READ_GRAPH = f"""{WITH_LINE_KEYS}, {LINKS}
SELECT read_id, seq,
       coalesce((SELECT list(dst ORDER BY dst) FROM links WHERE src = read_id), []) AS successors,
       (SELECT count(*) FROM links WHERE dst = read_id) AS in_degree
FROM (SELECT read_id, max(seq) AS seq FROM read_rows GROUP BY read_id)
"""
