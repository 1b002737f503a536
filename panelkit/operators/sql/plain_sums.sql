-- Each source summed over all its rows, subtotals included.
-- uses: keyed_rows
SELECT source, state, year, sex, coalesce(sum(value), 0) AS amount FROM keyed_rows GROUP BY ALL
