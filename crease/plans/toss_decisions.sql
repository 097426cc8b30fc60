-- Share of matches won by the toss winner, per toss decision.
WITH t AS (
  SELECT info.toss.decision AS decision, count(*) AS matches,
         count(*) FILTER (WHERE info.toss.winner = info.outcome.winner) AS toss_winner_won
  FROM match_docs
  WHERE info.toss.decision IS NOT NULL AND info.toss.winner IS NOT NULL AND info.outcome.winner IS NOT NULL
  GROUP BY 1
)
SELECT *, CAST(round(CAST(CAST((toss_winner_won / NULLIF(matches, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS win_pct FROM t
