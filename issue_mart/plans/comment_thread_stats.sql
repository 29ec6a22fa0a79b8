-- Per issue comment thread: size, authors, first and last time, text length.
WITH d AS (SELECT DISTINCT * FROM issueaction)
SELECT issueid AS issue, count(DISTINCT id) AS comments, count(DISTINCT author) AS authors,
       min(created) AS first_created, max(created) AS last_created,
       COALESCE(sum(length(actionbody)), 0) AS body_chars
FROM d GROUP BY issueid
