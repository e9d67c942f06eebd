-- A breadth-first search from the members of the largest team.
WITH RECURSIVE members AS (
    SELECT DISTINCT id, trim(name, ' ') AS team
    FROM character_rows, unnest(string_split(teams, ',')) names(name)
    WHERE team <> ''
),
reached(id, distance, via_id) USING KEY (id) AS (
    SELECT id, 0, NULL::BIGINT FROM members
    WHERE team = (SELECT team FROM members GROUP BY team ORDER BY count(*) DESC, team LIMIT 1)
    UNION ALL
    SELECT mate.id, min(distance) + 1, min(reached.id)
    FROM reached JOIN members own USING (id) JOIN members mate ON mate.team = own.team
    WHERE mate.id NOT IN (SELECT id FROM recurring.reached)
    GROUP BY mate.id
)
SELECT DISTINCT id, distance, via_id FROM character_rows LEFT JOIN reached USING (id)
