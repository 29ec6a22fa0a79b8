-- Every text split into its lines, and each line tested by itself.
WITH texts AS (
    SELECT 'issue' AS kind, id, id AS issue, created, description AS body FROM issue
    UNION ALL SELECT DISTINCT 'comment', id, issueid, created, actionbody FROM issueaction
),
lines AS (SELECT kind, id, issue, created, unnest(string_split(body, chr(10))) AS line FROM texts),
frames AS (SELECT *, regexp_extract(line, '^[ \t]*at ([^ \t\r(]*\.[^ \t\r(]*)\(', 1) AS method FROM lines)
SELECT method, count(DISTINCT issue) AS issues, count(DISTINCT (kind, id)) AS texts, count(*) AS frames,
    min(created) AS first_seen, max(created) AS last_seen
FROM frames WHERE method <> '' GROUP BY method
