-- Per stored user key: issues created, reported and held; comments and change groups written.
WITH keys AS (
    SELECT creator AS k FROM issue UNION SELECT reporter FROM issue UNION SELECT assignee FROM issue
    UNION SELECT author FROM issueaction UNION SELECT author FROM changegroup
)
SELECT k AS user_key,
       (SELECT count(*) FROM issue WHERE creator = k) AS created,
       (SELECT count(*) FROM issue WHERE reporter = k) AS reported,
       (SELECT count(*) FROM issue WHERE assignee = k) AS assigned,
       (SELECT count(DISTINCT id) FROM issueaction WHERE author = k) AS comments,
       (SELECT count(*) FROM changegroup WHERE author = k) AS change_groups
FROM keys WHERE k IS NOT NULL
