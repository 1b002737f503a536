-- The cube rows of the panel years that are a total in every dimension, states as spelled.
-- uses: source_rows
SELECT source, spelled.state AS state, year, value
FROM source_rows
WHERE source <> 'students' AND folded_sex = 'both' AND age = 'overall' AND ethnicity = 'overall'
    AND year BETWEEN 2000 AND 2019
