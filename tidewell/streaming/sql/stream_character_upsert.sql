-- Each character's newest usable message, typed.
WITH decoded AS (
    -- The bytes are cut into the longest beginnings of UTF-8 sequences; broken ones become U+FFFD.
    SELECT partition_no, msg_offset, sent_at, array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(hex(msg_value), replace(
            '([0-7].)+|(C[^01]|D.)T|(E0[AB].|ED[89].|E[^0D]T)T?|(F0[9AB].|F48.|F[1-3]T)T?T?|..',
            'T', '([89AB].)'))], '') AS value
    FROM topic_messages
    WHERE msg_value IS NOT NULL
),
objects AS (
    SELECT *, CASE WHEN json_valid(value)
                   THEN if(json_type(value) = 'OBJECT', value, NULL) END AS doc
    FROM decoded
    WHERE doc IS NOT NULL
),
records AS (
    SELECT *, [if(json_type(doc, name) = 'VARCHAR', doc ->> name, NULL)
        FOR name IN ['id', 'PageID', 'Name', 'Universe', 'URL', 'Identity', 'Gender', 'Marital',
                     'Teams', 'Weight', 'Creators']] AS f
    FROM objects
)
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS id,
       try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS page_id,
       f[3] AS character_name,
       f[4] AS universe,
       f[5] AS url,
       f[6] AS identity_kind,
       f[7] AS gender,
       f[8] AS marital,
       f[9] AS teams,
       try_cast(regexp_extract(f[10], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS weight,
       f[11] AS creators,
       sent_at
FROM records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC) = 1
