-- Each change item paired with its group.
SELECT c.id AS item_id, g.id AS group_id, g.issueid AS issue, g.created AS date, g.author,
       c.field, c.oldvalue, c.oldstring, c.newvalue, c.newstring
FROM changeitem c JOIN changegroup g ON g.id = c.groupid
