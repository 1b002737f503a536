-- uses: source_rows
SELECT source, spelled.state AS state, spelled.district AS district, spelled.date AS date, spelled.sex AS sex,
    CASE WHEN source = 'population' THEN spelled.age END AS age, spelled.ethnicity AS ethnicity,
    value::DOUBLE AS amount, faults
FROM (
    SELECT *, [fault FOR fault IN [
        CASE WHEN coalesce(folded_state, '') = '' THEN 'no_state' END,
        CASE WHEN spelled.date IS NULL THEN 'no_date' WHEN year IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(sex, '') NOT IN ('Male', 'Female', 'Both') THEN 'bad_sex' END,
        CASE WHEN coalesce(age, '') = '' THEN 'no_age' END,
        CASE WHEN coalesce(ethnicity, '') = '' THEN 'no_ethnicity' END,
        CASE WHEN value IS NULL THEN 'no_value' WHEN value < 0 THEN 'negative' END,
        CASE WHEN source <> 'population' AND value % 1 <> 0 THEN 'fraction' END
    ] IF fault IS NOT NULL] AS faults
    FROM source_rows
    WHERE source <> 'students'
)
WHERE len(faults) > 0
