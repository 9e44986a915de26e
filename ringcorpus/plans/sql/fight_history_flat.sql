-- One row per stored fight.
SELECT url, CAST(pos - 1 AS INTEGER) AS pos, f.opponent AS opponent, f.method AS method,
       f."round" AS "round", f."time" AS "time"
FROM (SELECT url, unnest(fights) AS f, generate_subscripts(fights, 1) AS pos FROM athlete_profiles)
