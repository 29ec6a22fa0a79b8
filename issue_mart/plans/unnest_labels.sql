-- The label child table of the project's export: one row per label, with its sorted position.
SELECT l.issue AS id, row_number() OVER (PARTITION BY l.issue ORDER BY l.label NULLS FIRST) - 1 AS _list_idx, l.label AS value
FROM issuelabel l JOIN ($project_filter) i ON i.id = l.issue
