-- Every grid entry with its plain sums, null where a source has no rows.
-- uses: grid, plain_sums
SELECT list_order, state, year, sex,
    max(amount) FILTER (source = 'population') AS population,
    max(amount) FILTER (source = 'births') AS births,
    max(amount) FILTER (source = 'deaths') AS deaths,
    max(amount) FILTER (source = 'students') AS students
FROM grid LEFT JOIN plain_sums USING (state, year, sex)
GROUP BY ALL
