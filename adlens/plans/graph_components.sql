-- Connected components of the person graph by plain reachability: every
-- vertex (vertex rows and edge endpoints) is labelled with the smallest
-- vertex it reaches over undirected edges; written for DuckDB.
WITH RECURSIVE
nodes AS (
  SELECT id FROM graph_vertices
  UNION SELECT src FROM graph_edges
  UNION SELECT dst FROM graph_edges
),
links AS (
  SELECT src AS a, dst AS b FROM graph_edges
  UNION SELECT dst, src FROM graph_edges
),
reach(id, label) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON r.id = l.a
)
SELECT id, min(label) AS component
FROM reach
GROUP BY id
