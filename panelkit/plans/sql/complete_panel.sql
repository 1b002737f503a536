-- uses: gapless_panels
SELECT * EXCLUDE (build) FROM gapless_panels WHERE build = 'one_run'
