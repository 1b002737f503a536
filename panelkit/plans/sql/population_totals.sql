-- uses: grand_totals
SELECT state, year, value::DOUBLE AS population FROM grand_totals WHERE source = 'population'
