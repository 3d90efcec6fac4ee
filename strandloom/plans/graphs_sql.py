"""DuckDB reference queries for the plans in ``graphs``."""

from strandloom.plans.shared_sql import READS_BY_ID, WITH_READ_WINDOWS

_WITH_EDGES = """WITH RECURSIVE
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM read_edges WHERE src <> dst)"""

GRAPH_VERTICES = f"""WITH {READS_BY_ID},
ids AS (
    SELECT read_id FROM dna_reads
    UNION SELECT src FROM read_edges
    UNION SELECT dst FROM read_edges)
SELECT read_id, coalesce(seq, '') AS seq,
       read_id NOT IN (SELECT read_id FROM dna_reads) AS is_default,
       (SELECT count(*) FROM read_edges WHERE src = read_id) AS out_degree,
       (SELECT count(*) FROM read_edges WHERE dst = read_id) AS in_degree
FROM ids LEFT JOIN reads USING (read_id)
"""

GRAPH_TRIPLETS = f"""WITH {READS_BY_ID}
SELECT src, dst, attr, coalesce(a.seq, '') AS src_seq, coalesce(b.seq, '') AS dst_seq
FROM read_edges LEFT JOIN reads a ON a.read_id = src LEFT JOIN reads b ON b.read_id = dst
"""

EVIDENCE_REPORT = f"""{WITH_READ_WINDOWS},
sets AS (SELECT read_id, list(DISTINCT kmer) AS kmers FROM windows GROUP BY read_id),
checked AS (
    SELECT attr, CASE WHEN a.kmers IS NOT NULL AND b.kmers IS NOT NULL
                      THEN len(list_intersect(a.kmers, b.kmers)) END AS shared
    FROM (SELECT DISTINCT src, dst, attr FROM read_edges WHERE src <> dst)
    LEFT JOIN sets a ON a.read_id = src
    LEFT JOIN sets b ON b.read_id = dst)
SELECT attr, count(*) AS n_edges, count(shared) AS n_checked,
       count(*) FILTER (shared > 0) AS n_confirmed, avg(shared) AS mean_shared_kmers
FROM checked GROUP BY attr
"""

EDGES_WITHOUT_SHORTCUTS = f"""{_WITH_EDGES}
SELECT src, dst,
       count(*) OVER (PARTITION BY src) = 1 AND count(*) OVER (PARTITION BY dst) = 1 AS unambiguous
FROM (FROM edges EXCEPT SELECT a.src, b.dst FROM edges a JOIN edges b ON a.dst = b.src)
"""

BUBBLES = f"""{_WITH_EDGES},
entered AS (
    SELECT dst AS read_id, min(src) AS source_id FROM edges GROUP BY dst HAVING count(*) = 1),
exited AS (
    SELECT src AS read_id, min(dst) AS sink_id FROM edges GROUP BY src HAVING count(*) = 1),
sizes AS (SELECT read_id, max(length(seq)) AS size FROM dna_reads GROUP BY read_id)
SELECT source_id, sink_id, list(read_id ORDER BY read_id) AS branch_ids,
       first(read_id ORDER BY coalesce(size, 0) DESC, read_id) AS kept_id
FROM entered JOIN exited USING (read_id) LEFT JOIN sizes USING (read_id)
WHERE source_id <> sink_id GROUP BY ALL HAVING count(*) >= 2
"""

COMMUNITIES = f"""{_WITH_EDGES},
ballots AS MATERIALIZED (
    SELECT DISTINCT unnest([src, dst, src, dst]) AS read_id, unnest([dst, src, src, dst]) AS voter
    FROM edges),
history(step, voter, community_id) AS (
    SELECT DISTINCT 0, read_id, read_id FROM ballots
    UNION ALL
    SELECT step + 1, read_id, first(community_id ORDER BY votes DESC, community_id)
    FROM (SELECT step, read_id, community_id, count(*) AS votes
          FROM history JOIN ballots USING (voter) WHERE step < 10 GROUP BY ALL)
    GROUP BY step, read_id)
SELECT voter AS read_id, community_id,
       count(*) OVER (PARTITION BY community_id) AS community_size
FROM history WHERE step = 10
"""
