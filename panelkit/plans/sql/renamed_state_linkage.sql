-- Every last profile is compared with every first one of the next two years.
-- uses: ethnicity_panel
WITH amounts AS (
    SELECT state, year, ethnicity, (population::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS amount
    FROM ethnicity_panel
    WHERE population > 0
), spans AS (
    SELECT state, min(year) AS first_year, max(year) AS last_year FROM amounts GROUP BY state
), pairs AS (
    SELECT a.state AS former_state, b.state, a.last_year, b.first_year
    FROM spans a JOIN spans b ON b.first_year - a.last_year IN (1, 2)
), differences AS (
    SELECT former_state, state, last_year, first_year, ethnicity, abs(sum(amount)) AS apart, sum(abs(amount)) AS size
    FROM (
        SELECT p.*, ethnicity, amount FROM pairs p JOIN amounts a ON a.state = former_state AND year = last_year
        UNION ALL
        SELECT p.*, ethnicity, -amount FROM pairs p JOIN amounts a ON a.state = p.state AND year = first_year
    )
    GROUP BY ALL
), candidates AS (
    SELECT former_state, state, last_year, first_year, sum(apart)::DOUBLE / sum(size)::DOUBLE AS distance
    FROM differences
    GROUP BY former_state, state, last_year, first_year
    HAVING 20 * sum(apart) <= sum(size)
)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY former_state ORDER BY distance, state) = 1
    AND row_number() OVER (PARTITION BY state ORDER BY distance, former_state) = 1
