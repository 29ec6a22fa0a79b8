-- Per project: resolved issues and the mean and longest hours to resolution.
SELECT p.id AS project_id, p.pkey, count(*) AS resolved,
       avg(epoch_us(i.resolutiondate) - epoch_us(i.created)) / 3600000000.0 AS mean_hours,
       max(epoch_us(i.resolutiondate) - epoch_us(i.created)) / 3600000000.0 AS max_hours
FROM issue i JOIN project p ON p.id = i.project
WHERE i.resolution IS NOT NULL AND i.resolutiondate IS NOT NULL
GROUP BY p.id, p.pkey
