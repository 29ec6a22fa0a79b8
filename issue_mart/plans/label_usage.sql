-- Per exact label: stored rows and distinct issues.
SELECT label, count(*) AS label_rows, count(DISTINCT issue) AS issues FROM issuelabel WHERE label IS NOT NULL GROUP BY label
