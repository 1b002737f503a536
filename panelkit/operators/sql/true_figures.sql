-- The figures of the builds that count everybody once.
-- uses: aliased_figures, settled_figures
SELECT 'corrected' AS build, * FROM aliased_figures
UNION ALL
SELECT 'deduplicated', * FROM settled_figures
