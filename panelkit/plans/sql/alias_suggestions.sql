-- Compares all pairs. DuckDB measures bytes, so each pair is first respelled in a one-byte alphabet.
-- uses: state_coverage
WITH unmatched AS (
    SELECT state FROM state_coverage WHERE population_rows = 0 AND status <> 'not_targeted'
), pairs AS (
    SELECT u.state, c.state AS suggestion, c.population_rows,
        string_split(lower(u.state), '') AS a,
        string_split(lower(c.state), '') AS b,
        list_sort(list_distinct(a || b)) AS alphabet
    FROM unmatched u, state_coverage c
    WHERE c.status = 'not_targeted' AND c.population_rows > 0 AND abs(length(u.state) - length(c.state)) <= 2
), measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a IF letter <> ''], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b IF letter <> ''], '')
    )::INTEGER AS distance
    FROM pairs
)
SELECT state, suggestion, distance
FROM unmatched LEFT JOIN (FROM measured WHERE distance <= 2) USING (state)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY distance, population_rows DESC, suggestion) = 1
