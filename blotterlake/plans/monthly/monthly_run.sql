-- uses: silver_rebuild, first_delivery_rows
SELECT * FROM silver_rebuild SEMI JOIN first_delivery_rows USING (row_id)
