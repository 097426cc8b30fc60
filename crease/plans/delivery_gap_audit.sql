-- Holes in the ball numbering of every innings.
WITH seen AS (
  SELECT DISTINCT match_id, inning, "over", ball FROM ball_events
  WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" >= 0 AND ball >= 1
), expected AS (
  SELECT match_id, inning, unnest(range(0, max("over") + 1)) AS "over" FROM seen GROUP BY match_id, inning
), overs AS (SELECT match_id, inning, "over", max(ball) AS last, list(ball) AS balls FROM seen GROUP BY ALL)
SELECT e.match_id, e.inning, CAST(e."over" AS INTEGER) AS "over", o.last IS NULL AS whole_over,
       CASE WHEN o.last IS NULL THEN [] ELSE list_filter(range(1, o.last + 1), lambda b: NOT list_contains(o.balls, b)) END AS missing_balls
FROM expected e LEFT JOIN overs o ON e.match_id = o.match_id AND e.inning = o.inning AND e."over" = o."over"
WHERE o.last IS NULL OR o.last > len(o.balls)
