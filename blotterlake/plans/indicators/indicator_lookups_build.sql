-- uses: lookup_editions
SELECT * EXCLUDE (edition) FROM lookup_editions WHERE edition = 'latest'
