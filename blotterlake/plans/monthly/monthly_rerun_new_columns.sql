-- uses: enriched_rows, bronze_monthly_refresh
SELECT * FROM enriched_rows SEMI JOIN bronze_monthly_refresh USING (delivery, row_id)
