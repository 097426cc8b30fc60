-- One summary row per match document.
SELECT file_name, CAST(info.event.match_number AS VARCHAR) AS match_id, info.dates[1] AS match_date,
       info.season AS season, info.venue AS venue, info.city AS city,
       info.teams[1] AS team1, info.teams[2] AS team2,
       info.toss.winner AS toss_winner, info.toss.decision AS toss_decision,
       info.outcome.winner AS winner, info.outcome.result AS result,
       CAST(len(innings) AS INTEGER) AS innings,
       CAST(coalesce(list_sum(list_transform(innings, lambda i:
            coalesce(list_sum(list_transform(i.overs, lambda o: coalesce(len(o.deliveries), 0))), 0))), 0) AS BIGINT)
         AS deliveries
FROM match_docs
