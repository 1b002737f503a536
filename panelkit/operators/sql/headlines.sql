-- The both-sexes figure, or else the sum of the figures by sex.
-- uses: figures
SELECT source, state, year, coalesce(sum(amount) FILTER (sex = 'Both'), sum(amount)) AS headline
FROM figures
WHERE sex IN ('Male', 'Female', 'Both')
GROUP BY ALL
