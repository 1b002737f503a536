-- uses: crude_rates
SELECT source, year,
    (row_number() OVER (PARTITION BY source, year ORDER BY rate DESC, population DESC, state))::INTEGER AS place,
    state, population::DOUBLE AS population, rate
FROM crude_rates
QUALIFY place <= 10
