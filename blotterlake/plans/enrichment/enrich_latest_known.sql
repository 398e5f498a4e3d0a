-- uses: silver_rows, usable_records
WITH latest AS (
    FROM usable_records
    QUALIFY rank() OVER (PARTITION BY codigo ORDER BY fetched_at DESC, response_id DESC) = 1
), kept AS (
    SELECT serie, data, TRY_CAST(valor AS DECIMAL(18, 10)) AS amount
    FROM latest JOIN series_catalog USING (codigo)
    WHERE in_bounds AND amount IS NOT NULL
), days AS (
    SELECT data_comunicacao_bo,
           arg_max(amount, data) FILTER (WHERE serie = 'SELIC_Meta_Anual') AS selic_meta_anual,
           arg_max(amount, data) FILTER (WHERE serie = 'PIB_Anual_Corrente') AS pib_anual_corrente,
           arg_max(amount, data) FILTER (WHERE serie = 'IPCA_Mensal') AS ipca_mensal,
           arg_max(amount, data) FILTER (WHERE serie = 'IGP_M_Mensal') AS igp_m_mensal,
           arg_max(amount, data) FILTER (WHERE serie = 'INCC_Mensal') AS incc_mensal,
           arg_max(amount, data) FILTER (WHERE serie = 'PIB_Trimestral_Real') AS pib_trimestral_real,
           arg_max(amount, data) FILTER (WHERE serie = 'SELIC_Efetiva_Diaria') AS selic_efetiva_diaria
    FROM (SELECT DISTINCT data_comunicacao_bo FROM silver_rows) JOIN kept ON data <= data_comunicacao_bo
    GROUP BY data_comunicacao_bo
)
SELECT * FROM (SELECT row_id, data_comunicacao_bo FROM silver_rows) LEFT JOIN days USING (data_comunicacao_bo)
