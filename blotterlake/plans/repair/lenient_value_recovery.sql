-- uses: typed_rows
WITH dates AS (
    SELECT row_id, hora_ocorrencia_bo AS time_text, TRY_CAST(replace(COLUMNS('itude$'), ',', '.') AS DECIMAL(18, 10)),
           CASE WHEN regexp_full_match(COLUMNS('^data_'), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
                THEN try_strptime(COLUMNS('^data_'), ['%Y-%m-%d', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S'])::DATE END
    FROM occurrences
), lenient AS (
    SELECT * EXCLUDE (time_text), CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(time_text, '\d\d:\d\d(:\d\d)?')
            THEN data_ocorrencia_bo + try_strptime(time_text, ['%H:%M:%S', '%H:%M'])::TIME
    END AS hora_ocorrencia_bo
    FROM dates
), strict AS (
    SELECT row_id, list_sum([*COLUMNS('^(data|hora)_.*_bo$|itude$')]) AS readable
    FROM (SELECT row_id, (COLUMNS('^(data|hora)_.*_bo$|itude$') IS NOT NULL)::INT FROM typed_rows WHERE delivery = 1)
)
SELECT lenient.*,
       ((data_comunicacao_bo IS NOT NULL)::INT + (data_ocorrencia_bo IS NOT NULL)::INT
           + (hora_ocorrencia_bo IS NOT NULL)::INT
        + (latitude IS NOT NULL)::INT + (longitude IS NOT NULL)::INT - readable)::INT AS recovered
FROM lenient JOIN strict USING (row_id)
