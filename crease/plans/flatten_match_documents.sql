-- One delivery event per ball of every match document.
WITH i AS (SELECT file_name, CAST(info.event.match_number AS VARCHAR) AS match_id, unnest(innings) AS inn FROM match_docs),
o AS (SELECT file_name, match_id, inn.team AS team, unnest(inn.overs) AS ov FROM i),
d AS (SELECT file_name, match_id, team, ov."over" AS "over", unnest(ov.deliveries) AS dl,
             CAST(generate_subscripts(ov.deliveries, 1) AS INTEGER) AS ball FROM o)
SELECT match_id, team AS inning, "over", ball, dl.batter AS batsman, dl.bowler AS bowler,
       dl.non_striker AS non_striker, dl.runs.batter AS runs_batter, dl.runs.extras AS runs_extras,
       dl.runs.total AS runs_total, coalesce(dl.extras.wides, 0) AS extras_wides,
       coalesce(dl.extras.noballs, 0) AS extras_no_balls, team
FROM d
