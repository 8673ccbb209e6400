SELECT attribute, code, coalesce(name, number::TEXT) AS candidate, n_rows
FROM geography_votes
WHERE candidate IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY attribute, code) > 1
