-- Strike rates of at least ten balls, 3.5 or more scaled median absolute deviations from the median.
WITH rates AS (
  SELECT batsman AS player_name, match_id,
         CAST(round(CAST(CAST(sum(coalesce(runs_batter, 0)) / count(*) * 100.0 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman, match_id HAVING count(*) >= 10
), centre AS (SELECT median(strike_rate) AS m FROM rates),
spread AS (SELECT median(abs(strike_rate - m)) * 1.4826 AS s FROM rates, centre),
scored AS (
  SELECT player_name, match_id, strike_rate,
         CAST(round(CAST(CAST((strike_rate - m) / nullif(s, 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_z_score
  FROM rates, centre, spread
)
SELECT * FROM scored WHERE abs(median_z_score) >= 3.5
