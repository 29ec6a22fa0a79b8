-- The example statement over the source tables, with the key bound to $project_key.
SELECT i.id, i.issuenum, p.pkey FROM issue i JOIN project p ON p.id = i.project WHERE p.pkey = $project_key
