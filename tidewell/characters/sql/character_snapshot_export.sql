-- Every row, with null for empty text.
SELECT id,
       page_id,
       nullif(character_name, '') AS character_name,
       nullif(universe, '') AS universe,
       nullif(url, '') AS url,
       nullif(identity_kind, '') AS identity_kind,
       nullif(gender, '') AS gender,
       nullif(marital, '') AS marital,
       nullif(teams, '') AS teams,
       weight,
       nullif(creators, '') AS creators
FROM character_rows
