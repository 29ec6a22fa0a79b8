-- Distinct comments per issue project and calendar day of creation.
SELECT i.project, CAST(a.created AS DATE) AS day, count(DISTINCT a.id) AS comments
FROM issueaction a JOIN issue i ON i.id = a.issueid
GROUP BY i.project, CAST(a.created AS DATE)
