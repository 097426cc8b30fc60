-- Match documents lacking what the delivery flatten relies on.
WITH i AS (SELECT file_name, unnest(innings) AS inn FROM match_docs),
o AS (SELECT file_name, inn.team AS team, unnest(inn.overs) AS ov FROM i),
d AS (SELECT file_name, team, ov."over" AS "over", unnest(ov.deliveries) AS dl FROM o)
SELECT file_name, 'no_match_number' AS problem, CAST(NULL AS VARCHAR) AS innings_team, CAST(NULL AS INTEGER) AS "over"
FROM match_docs WHERE info.event.match_number IS NULL
UNION ALL
SELECT file_name, 'no_innings', NULL, NULL FROM match_docs WHERE innings IS NULL OR len(innings) = 0
UNION ALL
SELECT file_name, 'empty_over', team, ov."over" FROM o WHERE ov.deliveries IS NULL OR len(ov.deliveries) = 0
UNION ALL
SELECT file_name, 'no_non_striker', team, "over" FROM d WHERE dl.non_striker IS NULL
