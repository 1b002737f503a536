-- uses: grid, keyed_rows
SELECT state, year, sex, coalesce(sum(value), 0)::DOUBLE AS population, count(source) AS row_count
FROM grid LEFT JOIN (FROM keyed_rows WHERE source = 'population') USING (state, year, sex)
GROUP BY ALL
