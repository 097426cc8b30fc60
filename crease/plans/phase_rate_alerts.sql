-- Innings phases with |z| >= 2 within their phase.
WITH phases AS (
  SELECT match_id, team AS batting_team, CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS phase_runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS phase_legal_balls,
         CAST(0 AS BIGINT) AS phase_wickets_lost
  FROM ball_events GROUP BY 1, 2, 3
), phase_rows AS (
  SELECT *, CAST(round(CAST(CAST((phase_runs / NULLIF(phase_legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS phase_run_rate FROM phases
),
r AS (SELECT match_id, batting_team, match_phase, phase_run_rate AS run_rate FROM phase_rows WHERE phase_legal_balls > 0),
m AS (SELECT match_phase, avg(run_rate) AS m, stddev_samp(run_rate) AS s FROM r GROUP BY match_phase),
z AS (
  SELECT r.match_id, r.batting_team, r.match_phase, r.run_rate, CAST(round(CAST(CAST(((r.run_rate - m.m) / NULLIF(m.s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS z_score
  FROM r JOIN m ON r.match_phase = m.match_phase
)
SELECT * FROM z WHERE abs(z_score) >= 2.0
