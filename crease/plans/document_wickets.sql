-- One row per dismissal recorded in the match documents.
WITH i AS (SELECT file_name, CAST(info.event.match_number AS VARCHAR) AS match_id, unnest(innings) AS inn FROM match_docs),
o AS (SELECT file_name, match_id, inn.team AS team, unnest(inn.overs) AS ov FROM i),
d AS (SELECT file_name, match_id, team, ov."over" AS "over", unnest(ov.deliveries) AS dl,
             CAST(generate_subscripts(ov.deliveries, 1) AS INTEGER) AS ball FROM o),
wk AS (SELECT file_name, match_id, team, "over", ball, dl.batter AS batter, dl.bowler AS bowler,
              unnest(dl.wickets) AS w FROM d)
SELECT file_name, match_id, team AS inning, "over", ball, batter, bowler, w.player_out AS player_out,
       w.kind AS kind, coalesce(list_transform(w.fielders, lambda f: f.name), []) AS fielders
FROM wk
