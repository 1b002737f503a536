-- uses: portions
SELECT source, state, year, sex, total::DOUBLE AS total, portion::DOUBLE AS allocated, is_fallback
FROM portions
WHERE build = 'plain'
