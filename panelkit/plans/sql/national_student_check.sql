-- uses: figures
SELECT year, sex,
    (sum(amount) FILTER (state = 'Federation'))::BIGINT AS national,
    (sum(amount) FILTER (state <> 'Federation'))::BIGINT AS states_sum,
    count(*) FILTER (state <> 'Federation') AS states,
    "national" - states_sum AS difference,
    coalesce(difference = 0, false) AS agrees
FROM figures
WHERE source = 'students'
GROUP BY year, sex
