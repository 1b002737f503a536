-- The figures after one step of aliases, with each cell counted once: its most frequent value, else the greatest.
-- uses: overall_rows
WITH votes AS (
    SELECT source, coalesce(a.state, r.state) AS state, district, year, sex, value, count(*) AS votes
    FROM overall_rows r LEFT JOIN state_aliases a ON a.alias_name = r.state
    GROUP BY ALL
), winners AS (
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY source, state, district, year, sex ORDER BY votes DESC, value DESC) = 1
)
SELECT source, state, year, sex, sum(value) AS amount FROM winners GROUP BY ALL
