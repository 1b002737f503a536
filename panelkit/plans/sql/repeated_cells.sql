-- uses: cell_rows
SELECT source, state, district, year, sex, age, ethnicity, count(*) AS row_count,
    min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value, count(DISTINCT value) > 1 AS is_conflict
FROM cell_rows
GROUP BY ALL
HAVING row_count > 1
