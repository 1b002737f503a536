-- uses: overall_rows, distinct_revisions
WITH times AS (
    SELECT unnest([TIMESTAMP '2022-12-31', TIMESTAMP '2023-12-31', TIMESTAMP '2024-12-31']) AS as_of
), in_force AS (
    SELECT as_of, dataset AS source, state, district, year, sex, amount
    FROM times JOIN distinct_revisions ON issued_at <= as_of
    WHERE is_usable AND ethnicity = 'overall'
    QUALIFY row_number() OVER (
        PARTITION BY as_of, dataset, state, district, year, sex ORDER BY issued_at DESC, revision_id DESC
    ) = 1
), past_headlines AS (
    SELECT as_of, source, state, year, coalesce(sum(value) FILTER (sex = 'Both'), sum(value))::DOUBLE AS headline
    FROM (
        SELECT as_of, source, state, year, sex, value
        FROM (FROM times, overall_rows) ANTI JOIN in_force USING (as_of, source, state, district, year, sex)
        UNION ALL
        SELECT as_of, source, state, year, sex, amount FROM in_force
    )
    WHERE sex IN ('Male', 'Female', 'Both')
    GROUP BY ALL
)
SELECT as_of, state, year,
    max(headline) FILTER (source = 'population') AS population,
    max(headline) FILTER (source = 'births') AS live_births,
    max(headline) FILTER (source = 'deaths') AS deaths,
    CASE WHEN population > 0 THEN live_births / population END AS birth_rate,
    CASE WHEN population > 0 THEN deaths / population END AS death_rate
FROM past_headlines
GROUP BY as_of, state, year
HAVING population IS NOT NULL
