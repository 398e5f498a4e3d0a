-- uses: silver_rebuild
SELECT * FROM silver_rebuild
