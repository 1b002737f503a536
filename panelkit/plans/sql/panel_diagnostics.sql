-- uses: complete_panel
SELECT state, year, sum(population) AS pop_total, sum(live_births)::BIGINT AS births_total,
    sum(deaths)::BIGINT AS deaths_total, count(*) AS "rows"
FROM complete_panel
GROUP BY ALL
