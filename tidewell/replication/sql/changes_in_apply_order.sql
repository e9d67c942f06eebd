-- Session changes after the mark, numbered and cut into batches of 2000.
SELECT row_number() OVER (ORDER BY last_modified, doc_id) AS apply_no,
       (apply_no + 1999) // 2000 AS batch_no, doc_id, session_id, last_modified
FROM session_docs
WHERE last_modified > '2025-02-28 23:59:59.999'
