-- Components of the person graph (reachability labels) with the sorted
-- (id, name, age) of their vertex rows; written for DuckDB.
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
),
labels AS (
  SELECT id, min(label) AS component FROM reach GROUP BY id
)
SELECT l.component, list_sort(list({'id': v.id, 'name': v.name, 'age': v.age})) AS members
FROM graph_vertices v JOIN labels l ON v.id = l.id
GROUP BY l.component
