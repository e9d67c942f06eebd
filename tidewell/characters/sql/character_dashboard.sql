-- Distinct characters per category of each chart.
SELECT 'gender' AS chart, gender AS category, count(DISTINCT id) AS character_count
FROM character_rows GROUP BY gender
UNION ALL
SELECT 'teams' AS chart, teams AS category, count(DISTINCT id) AS character_count
FROM character_rows GROUP BY teams
UNION ALL
SELECT 'marital' AS chart, marital AS category, count(DISTINCT id) AS character_count
FROM character_rows GROUP BY marital
UNION ALL
SELECT 'universe' AS chart, universe AS category, count(DISTINCT id) AS character_count
FROM character_rows GROUP BY universe
