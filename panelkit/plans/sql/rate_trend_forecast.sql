-- uses: crude_rates
SELECT source, state, count(*)::INTEGER AS years_used, regr_slope(rate, year) AS slope,
    max(year) + 1 AS forecast_year, regr_intercept(rate, year) + slope * forecast_year AS forecast_rate
FROM crude_rates
GROUP BY source, state
HAVING years_used >= 5
