"""DuckDB reference queries for the plans in ``aligning``."""

from strandloom.plans.shared_sql import READS_BY_ID

# DuckDB's edit distance counts bytes, so each pair is first mapped to single-byte characters.
EDGE_EDIT_DISTANCES = f"""WITH {READS_BY_ID},
pairs AS (
    SELECT src, dst, a.seq AS seq_a, b.seq AS seq_b,
           array_to_string(list_distinct(string_split(seq_a || seq_b, '')), '') AS alphabet,
           array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS one_byte
    FROM (SELECT DISTINCT src, dst FROM read_edges)
    LEFT JOIN reads a ON a.read_id = src
    LEFT JOIN reads b ON b.read_id = dst)
SELECT src, dst,
       levenshtein(translate(seq_a, alphabet, one_byte),
                   translate(seq_b, alphabet, one_byte)) AS cost,
       1 - cost / greatest(length(seq_a), length(seq_b), 1) AS similarity
FROM pairs
"""
