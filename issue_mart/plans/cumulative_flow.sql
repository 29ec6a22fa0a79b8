-- Every issue's status looked up anew at the start of every month, then counted.
WITH months AS (SELECT unnest(generate_series(TIMESTAMP '2018-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS month),
items AS (
    SELECT g.issueid, g.created, i.id, i.oldvalue, i.newvalue
    FROM changeitem i JOIN changegroup g ON g.id = i.groupid WHERE i.field = 'status'
),
states AS (
    SELECT i.project, m.month,
        CASE WHEN EXISTS (SELECT 1 FROM items c WHERE c.issueid = i.id AND c.created <= m.month)
            THEN (SELECT c.newvalue FROM items c WHERE c.issueid = i.id AND c.created <= m.month ORDER BY c.created DESC, c.id DESC LIMIT 1)
        WHEN EXISTS (SELECT 1 FROM items c WHERE c.issueid = i.id)
            THEN (SELECT c.oldvalue FROM items c WHERE c.issueid = i.id ORDER BY c.created, c.id LIMIT 1)
        ELSE i.issuestatus END AS status
    FROM issue i JOIN months m ON i.created <= m.month
)
SELECT project, month::DATE AS month, status, count(*) AS issues FROM states GROUP BY ALL
