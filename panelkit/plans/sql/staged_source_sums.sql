-- uses: keyed_rows
SELECT source, state, year, sex, count(*) AS row_count, coalesce(sum(value), 0)::DOUBLE AS total,
    (sum(value) FILTER (age = 'overall' AND ethnicity = 'overall'))::DOUBLE AS figure
FROM keyed_rows
GROUP BY ALL
