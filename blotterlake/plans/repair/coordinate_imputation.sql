-- uses: silver_rows
WITH addresses AS (
    SELECT row_id, located, latitude, longitude, city, numero_logradouro AS number,
           if(numero_logradouro > 0, street, NULL) AS street
    FROM silver_rows
)
SELECT n.row_id, d.row_id AS donor_row_id, d.latitude, d.longitude, abs(d.number - n.number) AS number_gap
FROM addresses AS n LEFT JOIN (FROM addresses WHERE located) AS d USING (city, street)
WHERE NOT n.located
QUALIFY row_number() OVER (PARTITION BY n.row_id ORDER BY number_gap, d.number, d.row_id) = 1
