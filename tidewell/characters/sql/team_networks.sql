-- Networks of characters, found by passing the smallest id from team to team.
WITH RECURSIVE members AS (
    SELECT DISTINCT id, trim(name, ' ') AS team
    FROM character_rows, unnest(string_split(teams, ',')) names(name)
    WHERE team <> ''
),
links AS (
    SELECT DISTINCT a.team, b.team AS other FROM members a JOIN members b USING (id)
),
labels(team, label) USING KEY (team) AS (
    SELECT team, min(id) FROM members GROUP BY team
    UNION ALL
    SELECT other, min(labels.label)
    FROM labels JOIN links USING (team) JOIN recurring.labels known ON known.team = other
    WHERE labels.label < known.label
    GROUP BY other
),
placed AS (
    SELECT id, team, coalesce(label, id) AS network_id
    FROM character_rows LEFT JOIN members USING (id) LEFT JOIN labels USING (team)
),
sizes AS (
    SELECT network_id, count(DISTINCT id) AS network_size, count(DISTINCT team) AS network_teams
    FROM placed GROUP BY network_id
)
SELECT DISTINCT id, network_id, network_size, network_teams
FROM placed JOIN sizes USING (network_id)
