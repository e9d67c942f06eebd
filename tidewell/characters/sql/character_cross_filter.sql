-- Distinct characters for every subset of the four dimensions.
SELECT grouping(universe, gender, marital, teams)::INT AS rolled_up,
       universe, gender, marital, teams, count(DISTINCT id) AS character_count
FROM character_rows
GROUP BY CUBE (universe, gender, marital, teams)
HAVING count(*) > 0
