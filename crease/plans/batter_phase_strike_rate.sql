-- Strike rate per batter and phase across all matches.
WITH t AS (
  SELECT batsman, CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase,
         CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS runs, count(*) AS balls
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(round(CAST(CAST((runs / NULLIF(balls, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate FROM t
