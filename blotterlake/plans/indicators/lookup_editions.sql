-- The stacked lookups made from all responses ('latest') and from those before the last fetch day ('previous').
-- uses: usable_records, classified_series
WITH offered AS (
    SELECT 'latest' AS edition, * FROM series_responses
    UNION ALL
    SELECT 'previous', * FROM series_responses
    WHERE fetched_at::DATE < (SELECT max(fetched_at)::DATE FROM series_responses)
), chosen AS (
    SELECT edition, response_id
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY edition, codigo ORDER BY fetched_at DESC, response_id DESC) = 1
), observed AS (
    SELECT edition, classe, serie, data, valor,
           serie = first(serie) OVER (PARTITION BY edition, classe ORDER BY posicao, serie) AS is_anchor,
           lead(data) OVER (PARTITION BY edition, serie ORDER BY data) AS next_date
    FROM chosen JOIN usable_records USING (response_id) JOIN classified_series USING (codigo)
    WHERE in_bounds AND classe IS NOT NULL
), days AS (
    SELECT * REPLACE (data + unnest(range(if(classe = 'diarios', 1, coalesce(next_date - data, 1))))::INT AS data)
    FROM observed
)
SELECT edition, classe, data,
       max(valor) FILTER (WHERE serie = 'SELIC_Meta_Anual') AS selic_meta_anual,
       max(valor) FILTER (WHERE serie = 'PIB_Anual_Corrente') AS pib_anual_corrente,
       max(valor) FILTER (WHERE serie = 'IPCA_Mensal') AS ipca_mensal,
       max(valor) FILTER (WHERE serie = 'IGP_M_Mensal') AS igp_m_mensal,
       max(valor) FILTER (WHERE serie = 'INCC_Mensal') AS incc_mensal,
       max(valor) FILTER (WHERE serie = 'PIB_Trimestral_Real') AS pib_trimestral_real,
       max(valor) FILTER (WHERE serie = 'SELIC_Efetiva_Diaria') AS selic_efetiva_diaria
FROM days
GROUP BY edition, classe, data
HAVING bool_or(is_anchor)
