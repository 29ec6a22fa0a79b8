-- Each issue's status and assignee at $as_of, replayed from its change items.
WITH ev AS (
    SELECT g.issueid AS issue, g.created AS date, c.id AS item_id, c.field, c.oldvalue, c.newvalue
    FROM changeitem c JOIN changegroup g ON g.id = c.groupid
    WHERE c.field IN ('status', 'assignee')
),
agg AS (
    SELECT issue, field,
           count(*) FILTER (WHERE date <= $as_of) AS n_before,
           arg_max_null(newvalue, (date, item_id)) FILTER (WHERE date <= $as_of) AS v_before,
           arg_min_null(oldvalue, (date, item_id)) FILTER (WHERE date > $as_of) AS v_after
    FROM ev GROUP BY issue, field
)
SELECT i.id AS issue,
       CASE WHEN s.n_before > 0 THEN s.v_before WHEN s.issue IS NOT NULL THEN s.v_after ELSE i.issuestatus END AS status,
       CASE WHEN a.n_before > 0 THEN a.v_before WHEN a.issue IS NOT NULL THEN a.v_after ELSE i.assignee END AS assignee
FROM issue i
LEFT JOIN agg s ON s.issue = i.id AND s.field = 'status'
LEFT JOIN agg a ON a.issue = i.id AND a.field = 'assignee'
WHERE i.created <= $as_of
