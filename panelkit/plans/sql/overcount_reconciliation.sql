-- uses: headlines, plain_sums
WITH counted AS (
    SELECT source, state, year,
        coalesce(sum(amount) FILTER (sex IN ('Male', 'Female') OR sex = 'Both' AND source <> 'population'), 0)
            AS amount
    FROM plain_sums
    GROUP BY ALL
)
SELECT source, state, year, h.headline::DOUBLE AS headline, amount::DOUBLE AS summed,
    amount::DOUBLE / nullif(h.headline, 0)::DOUBLE AS factor, amount > h.headline AS is_overcounted
FROM headlines h JOIN counted USING (source, state, year)
WHERE source <> 'students'
