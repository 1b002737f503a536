-- uses: overall_rows, figures
WITH districts AS (
    SELECT state, year, sex, district, (sum(value) * 1000000)::HUGEINT AS units
    FROM overall_rows
    WHERE source = 'population' AND district <> '' AND sex IN ('Male', 'Female')
    GROUP BY ALL
    HAVING units > 0
), quotas AS (
    SELECT d.*, amount::HUGEINT AS pupils,
        amount::HUGEINT * units // sum(units) OVER whole AS least_share,
        amount::HUGEINT * units % sum(units) OVER whole AS remainder
    FROM districts d JOIN figures USING (state, year, sex)
    WHERE source = 'students' AND amount >= 0
    WINDOW whole AS (PARTITION BY state, year, sex)
)
SELECT state, year, sex, district, units / 1e6 AS weight,
    (least_share + (
        row_number() OVER (whole ORDER BY remainder DESC, district) <= pupils - sum(least_share) OVER whole
    )::INTEGER)::BIGINT AS students
FROM quotas
WINDOW whole AS (PARTITION BY state, year, sex)
