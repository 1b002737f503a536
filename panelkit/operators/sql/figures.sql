-- Each source summed over its overall rows.
-- uses: overall_rows
SELECT source, state, year, sex, sum(value) AS amount FROM overall_rows GROUP BY ALL
