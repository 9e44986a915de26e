-- Each stored fight linked to the single profile whose name key matches the opponent.
WITH fights AS (
    SELECT url, CAST(pos - 1 AS INTEGER) AS pos, f.opponent AS opponent
    FROM (SELECT url, unnest(fights) AS f, generate_subscripts(fights, 1) AS pos FROM athlete_profiles)
), keys AS (
    SELECT lower(nfc_normalize(regexp_replace(name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'))) AS k, url
    FROM athlete_profiles
), per_key AS (
    SELECT k, count(*) AS candidates, min(url) AS one FROM keys WHERE k IS NOT NULL AND k <> '' GROUP BY k
)
SELECT f.url, f.pos, f.opponent, coalesce(p.candidates, 0) AS candidates,
       CASE WHEN p.candidates = 1 THEN p.one END AS opponent_url
FROM fights f LEFT JOIN per_key p
  ON p.k = lower(nfc_normalize(regexp_replace(f.opponent, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')))
