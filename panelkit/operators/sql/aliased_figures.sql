-- The figures after one step of aliases.
-- uses: figures
SELECT source, coalesce(a.state, f.state) AS state, year, sex, sum(amount) AS amount
FROM figures f LEFT JOIN state_aliases a ON a.alias_name = f.state
GROUP BY ALL
