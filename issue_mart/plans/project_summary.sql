-- Per project: issues, unresolved issues and child-row volumes.
SELECT p.id AS project_id, p.pkey,
       (SELECT count(*) FROM issue i WHERE i.project = p.id) AS issues,
       (SELECT count(*) FROM issue i WHERE i.project = p.id AND i.resolution IS NULL) AS unresolved,
       (SELECT count(DISTINCT a.id) FROM issueaction a JOIN issue i ON i.id = a.issueid WHERE i.project = p.id) AS comments,
       (SELECT count(*) FROM issuelabel l JOIN issue i ON i.id = l.issue WHERE i.project = p.id) AS label_rows,
       (SELECT count(*) FROM changegroup g JOIN issue i ON i.id = g.issueid WHERE i.project = p.id) AS change_groups
FROM project p
