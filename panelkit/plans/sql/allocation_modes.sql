-- uses: figures, portions
WITH reported AS (
    SELECT source, state, year, bool_or(sex <> 'Both') AS is_by_sex
    FROM figures
    WHERE source IN ('births', 'deaths') AND sex IN ('Male', 'Female', 'Both')
    GROUP BY ALL
)
SELECT source, state, year, sex,
    coalesce(amount, 0)::DOUBLE AS count_off,
    (coalesce(amount, 0) + coalesce(portion, 0))::DOUBLE AS count_add,
    CASE WHEN is_by_sex THEN count_off ELSE portion::DOUBLE END AS count_fill
FROM (SELECT *, unnest(['Male', 'Female']) AS sex FROM reported)
LEFT JOIN figures USING (source, state, year, sex)
LEFT JOIN (FROM portions WHERE build = 'figures') USING (source, state, year, sex)
