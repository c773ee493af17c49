-- Entries that apply nationally or to AU-QLD and carry a valid ISO date.
WITH p AS (
  SELECT fetched_at, CAST(try_cast(payload AS JSON) AS JSON[]) AS entries FROM holiday_payloads
),
e AS (
  SELECT fetched_at, unnest(entries) AS el, generate_subscripts(entries, 1) - 1 AS entry_idx
  FROM p WHERE entries IS NOT NULL
),
v AS (
  SELECT fetched_at, entry_idx::INTEGER AS entry_idx,
         json_extract_string(el, '$.date') AS d,
         nullif(json_extract_string(el, '$.localName'), '') AS local_name,
         nullif(json_extract_string(el, '$.name'), '') AS plain_name,
         CASE WHEN json_type(el, '$.counties') = 'ARRAY'
              THEN CAST(json_extract(el, '$.counties') AS VARCHAR[]) END AS counties
  FROM e
)
SELECT fetched_at, entry_idx,
       try_strptime(d, '%Y-%m-%d')::DATE AS date,
       coalesce(local_name, plain_name, 'Public holiday') AS name,
       CASE WHEN counties IS NULL OR len(counties) = 0 THEN 'AU' ELSE 'AU-QLD' END AS subdivision,
       'nager.at' AS source
FROM v
WHERE (counties IS NULL OR len(counties) = 0 OR list_contains(counties, 'AU-QLD'))
  AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
