-- Final running batter totals over every feed record.
WITH raw AS (
  SELECT *, try(decode(value)) AS v FROM feed_records
), obj AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END END AS j FROM raw
), decoded AS (
  SELECT CASE json_type(j, '$.match_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.match_id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.match_id') AS VARCHAR) END AS "match_id",
         CASE json_type(j, '$.inning') WHEN 'VARCHAR' THEN json_extract_string(j, '$.inning') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.inning') AS VARCHAR) END AS "inning",
         CASE WHEN json_type(j, '$.over') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.over') AS INTEGER) END AS "over",
         CASE WHEN json_type(j, '$.ball') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.ball') AS INTEGER) END AS "ball",
         CASE json_type(j, '$.batsman') WHEN 'VARCHAR' THEN json_extract_string(j, '$.batsman') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.batsman') AS VARCHAR) END AS "batsman",
         CASE json_type(j, '$.bowler') WHEN 'VARCHAR' THEN json_extract_string(j, '$.bowler') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.bowler') AS VARCHAR) END AS "bowler",
         CASE json_type(j, '$.non_striker') WHEN 'VARCHAR' THEN json_extract_string(j, '$.non_striker') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.non_striker') AS VARCHAR) END AS "non_striker",
         CASE WHEN json_type(j, '$.runs_batter') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.runs_batter') AS INTEGER) END AS "runs_batter",
         CASE WHEN json_type(j, '$.runs_extras') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.runs_extras') AS INTEGER) END AS "runs_extras",
         CASE WHEN json_type(j, '$.runs_total') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.runs_total') AS INTEGER) END AS "runs_total",
         CASE WHEN json_type(j, '$.extras_wides') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.extras_wides') AS INTEGER) END AS "extras_wides",
         CASE WHEN json_type(j, '$.extras_no_balls') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.extras_no_balls') AS INTEGER) END AS "extras_no_balls",
         CASE json_type(j, '$.team') WHEN 'VARCHAR' THEN json_extract_string(j, '$.team') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.team') AS VARCHAR) END AS "team",
         "timestamp" AS event_time
  FROM obj
),
t AS (
  SELECT match_id, inning, batsman, CAST(sum(runs_batter) AS BIGINT) AS "RunsScored", count(*) AS "BallsFaced"
  FROM decoded GROUP BY match_id, inning, batsman
)
SELECT *, CAST(round(CAST(CAST(("RunsScored" / NULLIF("BallsFaced", 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS "StrikeRate" FROM t
