-- Issues of the projects whose key equals $project_key exactly.
SELECT * FROM issue WHERE project IN (SELECT id FROM project WHERE pkey = $project_key)
