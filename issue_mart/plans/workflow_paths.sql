-- A recursive walk is not needed: a step is kept when it differs from the one before it.
WITH items AS (
    SELECT g.issueid, g.created, i.id, i.oldvalue, i.newvalue,
        row_number() OVER (PARTITION BY g.issueid ORDER BY g.created, i.id) AS n
    FROM changeitem i JOIN changegroup g ON g.id = i.groupid WHERE i.field = 'status'
),
steps AS (
    SELECT issueid, 0 AS n, oldvalue AS status FROM items WHERE n = 1 AND oldvalue IS NOT NULL
    UNION ALL SELECT issueid, n, coalesce(newvalue, '?') FROM items
    UNION ALL SELECT id, 0, issuestatus FROM issue WHERE id NOT IN (SELECT issueid FROM items)
),
marked AS (SELECT *, lag(status) OVER (PARTITION BY issueid ORDER BY n) AS before FROM steps),
paths AS (SELECT issueid, string_agg(status, ' > ' ORDER BY n) AS path FROM marked WHERE before IS DISTINCT FROM status GROUP BY issueid),
ends AS (SELECT issueid, max(created) AS ended FROM items GROUP BY issueid)
SELECT i.project, p.path, count(*) AS issues,
    avg(coalesce(epoch_us(e.ended) - epoch_us(i.created), 0)) / 3600000000 AS mean_hours
FROM issue i JOIN paths p ON p.issueid = i.id LEFT JOIN ends e ON e.issueid = i.id
GROUP BY i.project, p.path
