-- Validity interval of every recorded field value.
SELECT c.id AS item_id, g.issueid AS issue, c.field, g.created AS valid_from,
       lead(g.created) OVER (PARTITION BY g.issueid, c.field ORDER BY g.created, c.id) AS valid_to,
       c.newvalue, c.newstring
FROM changeitem c JOIN changegroup g ON g.id = c.groupid
