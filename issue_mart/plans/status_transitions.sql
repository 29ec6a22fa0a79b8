-- Per project: counts of status changes by raw status ids.
SELECT i.project, c.oldvalue AS from_status, c.newvalue AS to_status, count(*) AS transitions
FROM changeitem c JOIN changegroup g ON g.id = c.groupid JOIN issue i ON i.id = g.issueid
WHERE c.field = 'status'
GROUP BY i.project, c.oldvalue, c.newvalue
