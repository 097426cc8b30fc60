-- Distinct payloads of the feed per match.
WITH payloads AS (SELECT DISTINCT value FROM feed_records),
text AS (SELECT try(decode(value)) AS v FROM payloads),
obj AS (SELECT CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END END AS j FROM text)
SELECT json_extract_string(j, '$.match_id') AS match_id, count(*) AS deliveries FROM obj GROUP BY 1
