-- The silver rows of the first download, with helpers that many statements need: the report as one
-- value, whether the row is located, and its names with placeholders as null.
-- uses: typed_rows
SELECT *, {'station': nome_delegacia, 'ano': ano, 'number': num_bo} AS report,
       coalesce(latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located,
       if(nome_delegacia IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, nome_delegacia) AS station,
       if(cidade IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, cidade) AS city,
       if(bairro IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, bairro) AS neighbourhood,
       if(logradouro IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, logradouro) AS street,
       if(rubrica IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, rubrica) AS heading
FROM typed_rows
WHERE delivery = 1 AND num_bo IS NOT NULL
