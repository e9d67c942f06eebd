-- The price changes of the exported lines that convert as a whole.
WITH parsed AS (
    SELECT line_id, collection_name,
           CASE WHEN json_valid(line_text)
                THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END
               AS doc
    FROM dump_lines
    WHERE collection_name = 'ProductPriceHistory'
),
typed AS (
    SELECT line_id,
           lower(if(json_type(doc, '$.product_id') = 'VARCHAR', doc ->> '$.product_id', NULL))
               AS product_id,
           if(json_type(doc, '$.currency') = 'VARCHAR', doc ->> '$.currency', NULL) AS currency,
           try_cast(regexp_extract(doc ->> 'current_price',
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS current_price,
           try_cast(regexp_extract((doc -> 'last_modified') ->> '$."$date"',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1)
               AS TIMESTAMP) AS changed,
           [try_cast(regexp_extract((change -> 'date') ->> '$."$date"',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1) AS TIMESTAMP)
               FOR change IN json_extract(doc, '$.price_changes[*]')] AS dates,
           [try_cast(regexp_extract(change ->> 'price',
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
               FOR change IN json_extract(doc, '$.price_changes[*]')] AS prices
    FROM parsed
)
SELECT line_id, generate_subscripts(dates, 1)::INT AS element_no, product_id, currency,
       unnest(dates) AS price_date, unnest(prices) AS price, current_price
FROM typed
WHERE product_id IS NOT NULL AND currency IS NOT NULL AND current_price IS NOT NULL
  AND changed IS NOT NULL AND list_count(dates) = len(dates) AND list_count(prices) = len(prices)
