-- uses: grid_sums
SELECT state, year, sex, coalesce(population, 0)::DOUBLE AS population FROM grid_sums
