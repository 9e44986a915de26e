-- Wins, losses and draws of the first digits-digits-digits run of the record text.
SELECT url, record,
       TRY_CAST(nullif(regexp_extract(record, '([0-9]+)-([0-9]+)-([0-9]+)', 1), '') AS INTEGER) AS wins,
       TRY_CAST(nullif(regexp_extract(record, '([0-9]+)-([0-9]+)-([0-9]+)', 2), '') AS INTEGER) AS losses,
       TRY_CAST(nullif(regexp_extract(record, '([0-9]+)-([0-9]+)-([0-9]+)', 3), '') AS INTEGER) AS draws
FROM athlete_profiles
