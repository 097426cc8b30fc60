-- Directory of the registered players of the match documents.
WITH r AS (
  SELECT file_name, info.event.match_number AS number, info.dates AS dates, unnest(info.registry) AS r FROM match_docs
), e AS (SELECT file_name, number, dates, r.identifier AS identifier, r.name AS name FROM r WHERE r.identifier IS NOT NULL),
p AS (SELECT file_name, unnest(info.players) AS p FROM match_docs),
side AS (SELECT file_name, p.team AS team, unnest(p.names) AS name FROM p),
teams AS (SELECT DISTINCT identifier, team FROM e JOIN side USING (file_name, name) WHERE team IS NOT NULL),
shared AS (SELECT name FROM e WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT identifier) > 1)
SELECT identifier, coalesce(list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)), []) AS names,
       coalesce((SELECT list_sort(list(team)) FROM teams t WHERE t.identifier = e.identifier), []) AS teams,
       count(DISTINCT number) AS matches, min(list_min(dates)) AS first_date, max(list_max(dates)) AS last_date,
       coalesce(bool_or(name IN (SELECT name FROM shared)), false) AS name_shared
FROM e GROUP BY identifier
