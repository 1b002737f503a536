-- uses: crude_rates
WITH medians AS (
    SELECT source, state, median(rate) AS median_rate FROM crude_rates GROUP BY ALL HAVING count(*) >= 5
)
SELECT source, state, year, rate, median_rate, if(rate > median_rate, 'high', 'low') AS direction
FROM crude_rates JOIN medians USING (source, state)
QUALIFY abs(rate - median_rate) > 5 * median(abs(rate - median_rate)) OVER (PARTITION BY source, state) + 0.000001
