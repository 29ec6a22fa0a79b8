-- Waits of more than a day are late; the bot 'automation' answers nobody.
WITH waits AS (
    SELECT i.project, date_trunc('month', i.created)::DATE AS month,
        (SELECT min(epoch_us(a.created) - epoch_us(i.created)) / 3600000000 FROM issueaction a
         WHERE a.issueid = i.id AND a.created >= i.created AND a.author <> 'automation' AND a.author IS DISTINCT FROM i.reporter) AS hours
    FROM issue i
)
SELECT p.id AS project_id, p.pkey, month, count(*) AS issues, count(hours) AS answered,
    count(*) FILTER (hours <= 24) AS in_target, median(hours) AS median_hours
FROM waits JOIN project p ON p.id = project GROUP BY p.id, p.pkey, month
