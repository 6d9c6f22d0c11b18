-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH chars AS (
    -- the characters Python's str.strip() removes
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS strip_chars
),
long AS (
    SELECT * FROM (SELECT id, nu_inscricao, nu_ano, tp_faixa_etaria, tp_estado_civil, tp_cor_raca, tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu, tp_escola, tp_ensino, in_treineiro, co_municipio_esc, co_uf_esc, tp_dependencia_adm_esc, tp_localizacao_esc, tp_sit_func_esc, co_municipio_prova, co_uf_prova, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt, tp_lingua, tp_status_redacao FROM bronze_candidates)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (nu_inscricao, nu_ano, tp_faixa_etaria, tp_estado_civil, tp_cor_raca, tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu, tp_escola, tp_ensino, in_treineiro, co_municipio_esc, co_uf_esc, tp_dependencia_adm_esc, tp_localizacao_esc, tp_sit_func_esc, co_municipio_prova, co_uf_prova, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt, tp_lingua, tp_status_redacao))
),
kinds AS (
    SELECT * FROM (VALUES
        ('nu_inscricao', 'number', CAST(-9223372036854775808 AS HUGEINT), CAST(9223372036854775807 AS HUGEINT)),
        ('nu_ano', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_faixa_etaria', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_estado_civil', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_cor_raca', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_nacionalidade', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_st_conclusao', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_ano_concluiu', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_escola', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_ensino', 'code', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('in_treineiro', 'flag', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('co_municipio_esc', 'number', CAST(-2147483648 AS HUGEINT), CAST(2147483647 AS HUGEINT)),
        ('co_uf_esc', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_dependencia_adm_esc', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_localizacao_esc', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_sit_func_esc', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('co_municipio_prova', 'number', CAST(-2147483648 AS HUGEINT), CAST(2147483647 AS HUGEINT)),
        ('co_uf_prova', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('nu_nota_cn', 'score', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_ch', 'score', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_lc', 'score', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_mt', 'score', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_redacao', 'score', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('tp_presenca_cn', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_presenca_ch', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_presenca_lc', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_presenca_mt', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_lingua', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_status_redacao', 'number', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT))
    ) AS k(column_name, kind, lo, hi)
),
cleaned AS (
    SELECT l.id, l.column_name, l.raw_value, k.kind, k.lo, k.hi,
           CASE WHEN trim(l.raw_value, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(l.raw_value, strip_chars) END AS v
    FROM long l JOIN kinds k USING (column_name) CROSS JOIN chars
),
parsed AS (
    SELECT *, regexp_full_match(replace(v, ',', '.'), '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))') AS readable,
           replace(replace(v, ',', '.'), '_', '') AS p
    FROM cleaned
),
judged AS (
    SELECT id, column_name, raw_value,
        CASE
            WHEN v IS NULL THEN NULL
            WHEN kind = 'code' THEN CASE WHEN substr(v, 1, 1) IN ('0','1','2','3','4','5','6','7','8','9') THEN NULL ELSE 'bad_code' END
            WHEN kind = 'flag' THEN CASE WHEN substr(v, 1, 1) IN ('1','t','T','y','Y','0','f','F','n','N') THEN NULL ELSE 'bad_code' END
            WHEN NOT readable THEN NULL
            WHEN isnan(TRY_CAST(p AS DOUBLE)) THEN NULL
            WHEN isinf(TRY_CAST(p AS DOUBLE)) THEN 'out_of_range'
            WHEN kind = 'number' AND coalesce(TRY_CAST(trunc(TRY_CAST(p AS DOUBLE)) AS HUGEINT) NOT BETWEEN lo AND hi, true) THEN 'out_of_range'
            WHEN kind = 'score' AND coalesce(abs(TRY_CAST(p AS DECIMAL(38,2))) > 9999.99, true) THEN 'out_of_range'
        END AS reason
    FROM parsed
),
rejects AS (
    SELECT id AS bronze_id, column_name, raw_value, reason FROM judged WHERE reason IS NOT NULL
),
silver AS (
    SELECT b.id AS bronze_id,
           row_number() OVER (ORDER BY b.id) AS silver_id,
           CASE WHEN substr(CASE WHEN trim(b.in_treineiro, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.in_treineiro, strip_chars) END, 1, 1) IN ('1','t','T','y','Y') THEN true
                WHEN substr(CASE WHEN trim(b.in_treineiro, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.in_treineiro, strip_chars) END, 1, 1) IN ('0','f','F','n','N') THEN false END AS in_treineiro,
           substr(CASE WHEN trim(b.sg_uf_prova, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.sg_uf_prova, strip_chars) END, 1, 2) AS sg_uf_prova,
           CASE WHEN regexp_full_match(replace(CASE WHEN trim(b.nu_nota_mt, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_mt, strip_chars) END, ',', '.'), '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))')
                  AND NOT isnan(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_mt, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_mt, strip_chars) END, ',', '.'), '_', '') AS DOUBLE))
             THEN CAST(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_mt, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_mt, strip_chars) END, ',', '.'), '_', '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) END AS nu_nota_mt,
           CASE WHEN regexp_full_match(replace(CASE WHEN trim(b.nu_nota_cn, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_cn, strip_chars) END, ',', '.'), '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))')
                  AND NOT isnan(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_cn, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_cn, strip_chars) END, ',', '.'), '_', '') AS DOUBLE))
             THEN CAST(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_cn, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_cn, strip_chars) END, ',', '.'), '_', '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) END AS nu_nota_cn,
           CASE WHEN regexp_full_match(replace(CASE WHEN trim(b.nu_nota_ch, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_ch, strip_chars) END, ',', '.'), '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))')
                  AND NOT isnan(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_ch, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_ch, strip_chars) END, ',', '.'), '_', '') AS DOUBLE))
             THEN CAST(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_ch, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_ch, strip_chars) END, ',', '.'), '_', '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) END AS nu_nota_ch,
           CASE WHEN regexp_full_match(replace(CASE WHEN trim(b.nu_nota_lc, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_lc, strip_chars) END, ',', '.'), '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))')
                  AND NOT isnan(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_lc, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_lc, strip_chars) END, ',', '.'), '_', '') AS DOUBLE))
             THEN CAST(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_lc, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_lc, strip_chars) END, ',', '.'), '_', '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) END AS nu_nota_lc,
           CASE WHEN regexp_full_match(replace(CASE WHEN trim(b.nu_nota_redacao, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_redacao, strip_chars) END, ',', '.'), '[+-]?(?:(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?|(?i:inf|infinity|nan))')
                  AND NOT isnan(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_redacao, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_redacao, strip_chars) END, ',', '.'), '_', '') AS DOUBLE))
             THEN CAST(TRY_CAST(replace(replace(CASE WHEN trim(b.nu_nota_redacao, strip_chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(b.nu_nota_redacao, strip_chars) END, ',', '.'), '_', '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) END AS nu_nota_redacao
    FROM bronze_candidates b CROSS JOIN chars
    WHERE b.id NOT IN (SELECT bronze_id FROM rejects)
)
SELECT silver_id AS id,
       CAST((coalesce(nu_nota_cn, 0) + coalesce(nu_nota_ch, 0) + coalesce(nu_nota_lc, 0) + coalesce(nu_nota_mt, 0) + coalesce(nu_nota_redacao, 0))
            * 0.2 AS DECIMAL(7,3)) AS composite_score
FROM silver
