-- The text of every message but tombstones.
WITH decoded AS (
    -- The bytes are cut into the longest beginnings of UTF-8 sequences; broken ones become U+FFFD.
    SELECT partition_no, msg_offset, sent_at, array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(hex(msg_value), replace(
            '([0-7].)+|(C[^01]|D.)T|(E0[AB].|ED[89].|E[^0D]T)T?|(F0[9AB].|F48.|F[1-3]T)T?T?|..',
            'T', '([89AB].)'))], '') AS value
    FROM topic_messages
    WHERE msg_value IS NOT NULL
)
SELECT value FROM decoded
