-- Rows written over 120 s after some later ball of the innings (brute force).
WITH k AS (
  SELECT row_number() OVER () AS rid, match_id, inning, "over", ball, event_time
  FROM ball_events
  WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
)
SELECT a.match_id, a.inning, a."over", a.ball, a.event_time,
       (epoch_us(a.event_time) - min(epoch_us(b.event_time))) / 1e6 AS lateness_seconds
FROM k a JOIN k b
  ON a.match_id = b.match_id AND a.inning = b.inning
 AND (b."over" > a."over" OR (b."over" = a."over" AND b.ball > a.ball))
 AND epoch_us(a.event_time) - epoch_us(b.event_time) > 120000000
GROUP BY a.rid, a.match_id, a.inning, a."over", a.ball, a.event_time
