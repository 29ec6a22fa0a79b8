-- Stored rows of each label.
SELECT label, count(*) AS label_rows FROM issuelabel WHERE label IS NOT NULL GROUP BY label
