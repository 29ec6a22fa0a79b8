-- Seconds each issue spent in each status up to $as_of.
WITH ev AS (
    SELECT g.issueid AS issue, i.created AS issue_created, g.created AS date, c.id AS item_id, c.oldvalue, c.newvalue
    FROM changeitem c JOIN changegroup g ON g.id = c.groupid JOIN issue i ON i.id = g.issueid
    WHERE c.field = 'status' AND g.created <= $as_of
),
o AS (
    SELECT *, COALESCE(lead(date) OVER w, $as_of) AS until, row_number() OVER w AS rn
    FROM ev WINDOW w AS (PARTITION BY issue ORDER BY date, item_id)
),
spans AS (
    SELECT issue, newvalue AS status, (epoch_us(until) - epoch_us(date)) / 1e6 AS seconds FROM o
    UNION ALL
    SELECT issue, oldvalue, (epoch_us(date) - epoch_us(issue_created)) / 1e6 FROM o WHERE rn = 1 AND oldvalue IS NOT NULL
)
SELECT issue, status, sum(seconds) AS seconds FROM spans GROUP BY issue, status
