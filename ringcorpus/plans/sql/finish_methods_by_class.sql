-- How listed fights ended, per cleaned weight class.
WITH fights AS (
    SELECT url,
           nullif(regexp_replace(
               regexp_replace(weight_class,
                   '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(division|weight class)[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*:?[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*',
                   '', 'i'),
               '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g'), '') AS weight_class,
           unnest(fights) AS f
    FROM athlete_profiles
), classed AS (
    SELECT url, weight_class,
           CASE
               WHEN f.method IS NULL
                    OR regexp_replace(f.method, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g') = ''
                    THEN 'unknown'
               WHEN regexp_matches(f.method, 'no contest|\bnc\b', 'i') THEN 'no_contest'
               WHEN regexp_matches(f.method, '\bdq\b|disqualif', 'i') THEN 'disqualification'
               WHEN regexp_matches(f.method, 'decision', 'i') THEN 'decision'
               WHEN regexp_matches(f.method, 'submission|choke|armbar|triangle|kimura|guillotine', 'i') THEN 'submission'
               WHEN regexp_matches(f.method, '\bt?ko\b|knockout|punch|kick|strike|elbow|knee|ground and pound|stoppage', 'i') THEN 'ko_tko'
               ELSE 'other'
           END AS method_class,
           TRY_CAST(nullif(regexp_extract(f.round, '([0-9]+)', 1), '') AS INTEGER) AS rnd
    FROM fights
), per AS (
    SELECT weight_class, method_class, count(*) AS fights, count(DISTINCT url) AS athletes, avg(rnd) AS avg_round
    FROM classed
    GROUP BY ALL
)
SELECT weight_class, method_class, fights, athletes, round(avg_round, 6) AS avg_round,
       round(fights / sum(fights) OVER (PARTITION BY weight_class), 6) AS share
FROM per
