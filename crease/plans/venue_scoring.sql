-- Average first- and second-innings totals and highest total per venue.
WITH t AS (
  SELECT info.venue AS venue,
         CASE WHEN len(innings) >= 1 THEN coalesce(list_sum(list_transform(innings[1].overs, lambda o:
           coalesce(list_sum(list_transform(o.deliveries, lambda d: coalesce(d.runs.total, 0))), 0))), 0) END AS first,
         CASE WHEN len(innings) >= 2 THEN coalesce(list_sum(list_transform(innings[2].overs, lambda o:
           coalesce(list_sum(list_transform(o.deliveries, lambda d: coalesce(d.runs.total, 0))), 0))), 0) END AS second
  FROM match_docs WHERE info.venue IS NOT NULL
)
SELECT venue, count(*) AS matches,
       CAST(round(CAST(CAST((avg(first)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS first_innings_avg,
       CAST(round(CAST(CAST((avg(second)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS second_innings_avg,
       CAST(greatest(max(first), max(second)) AS BIGINT) AS highest_total
FROM t WHERE first IS NOT NULL GROUP BY venue
