-- Missing fields, fight count and whole days since update (to 2026-04-01 UTC).
SELECT url,
       CAST(list_sum(list_transform(
           [name, nickname, weight_class, record, stance, reach, height, dob, country],
           lambda x: CAST(x IS NULL OR regexp_replace(x, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '' AS INTEGER)
       )) AS INTEGER) AS missing,
       CAST(len(fights) AS INTEGER) AS fights,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(updated_at)) / 86400000000.0) AS INTEGER) AS stale_days
FROM athlete_profiles
