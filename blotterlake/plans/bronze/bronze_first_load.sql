-- uses: first_delivery_rows
SELECT * EXCLUDE (delivery, descr_subtipolocal, data_hora_registro) FROM first_delivery_rows
