SELECT state, date, sex, age, ethnicity, population, district
FROM (
    SELECT
        CASE WHEN COLUMNS(* EXCLUDE (population)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (population)) END,
        CASE WHEN isfinite(population) THEN population END AS population
    FROM population_cube
)
