-- Each comment id once, with its row (copies of an id are identical).
SELECT DISTINCT id, issueid, author, actiontype, created, updated, actionbody FROM issueaction
