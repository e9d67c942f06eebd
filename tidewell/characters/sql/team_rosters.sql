-- Each team's size, make-up and most frequent creator.
WITH members AS (
    SELECT DISTINCT id, trim(name, ' ') AS team
    FROM character_rows, unnest(string_split(teams, ',')) names(name)
    WHERE team <> ''
),
made_by AS (
    SELECT DISTINCT id, trim(name, ' ') AS creator
    FROM character_rows, unnest(string_split(creators, ',')) names(name)
    WHERE creator <> ''
),
leading_creators AS (
    SELECT team, creator, count(*) AS created FROM members JOIN made_by USING (id)
    GROUP BY team, creator
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY created DESC, creator) = 1
)
SELECT team, count(*) AS members, count(DISTINCT universe) AS universes,
       avg(weight) FILTER (isfinite(weight)) AS avg_weight,
       creator AS top_creator, coalesce(created, 0) AS top_creator_members
FROM members
JOIN (SELECT DISTINCT id, universe, weight FROM character_rows) USING (id)
LEFT JOIN leading_creators USING (team)
GROUP BY ALL
