-- uses: plain_sums
SELECT state, year, m::DOUBLE AS male_population, f::DOUBLE AS female_population,
    CASE WHEN m + f > 0 THEN m::DOUBLE / (m + f)::DOUBLE ELSE 105 / 205 END AS male_share,
    NOT coalesce(m + f > 0, false) AS is_fallback
FROM (
    SELECT state, year, max(amount) FILTER (sex = 'Male') AS m, max(amount) FILTER (sex = 'Female') AS f
    FROM plain_sums
    WHERE source = 'population'
    GROUP BY ALL
)
