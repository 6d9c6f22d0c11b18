-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH bronze AS (
    SELECT
        row_number() OVER (ORDER BY source_archive, line_number) AS id,
        CASE WHEN "NU_INSCRICAO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_INSCRICAO" END AS nu_inscricao,
        CASE WHEN "NU_ANO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_ANO" END AS nu_ano,
        CASE WHEN "TP_FAIXA_ETARIA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_FAIXA_ETARIA" END AS tp_faixa_etaria,
        CASE WHEN "TP_SEXO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_SEXO" END AS tp_sexo,
        CASE WHEN "TP_ESTADO_CIVIL" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_ESTADO_CIVIL" END AS tp_estado_civil,
        CASE WHEN "TP_COR_RACA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_COR_RACA" END AS tp_cor_raca,
        CASE WHEN "TP_NACIONALIDADE" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_NACIONALIDADE" END AS tp_nacionalidade,
        CASE WHEN "TP_ST_CONCLUSAO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_ST_CONCLUSAO" END AS tp_st_conclusao,
        CASE WHEN "TP_ANO_CONCLUIU" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_ANO_CONCLUIU" END AS tp_ano_concluiu,
        CASE WHEN "TP_ESCOLA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_ESCOLA" END AS tp_escola,
        CASE WHEN "TP_ENSINO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_ENSINO" END AS tp_ensino,
        CASE WHEN "IN_TREINEIRO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "IN_TREINEIRO" END AS in_treineiro,
        CASE WHEN "CO_MUNICIPIO_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "CO_MUNICIPIO_ESC" END AS co_municipio_esc,
        CASE WHEN "NO_MUNICIPIO_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NO_MUNICIPIO_ESC" END AS no_municipio_esc,
        CASE WHEN "CO_UF_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "CO_UF_ESC" END AS co_uf_esc,
        CASE WHEN "SG_UF_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "SG_UF_ESC" END AS sg_uf_esc,
        CASE WHEN "TP_DEPENDENCIA_ADM_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_DEPENDENCIA_ADM_ESC" END AS tp_dependencia_adm_esc,
        CASE WHEN "TP_LOCALIZACAO_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_LOCALIZACAO_ESC" END AS tp_localizacao_esc,
        CASE WHEN "TP_SIT_FUNC_ESC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_SIT_FUNC_ESC" END AS tp_sit_func_esc,
        CASE WHEN "CO_MUNICIPIO_PROVA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "CO_MUNICIPIO_PROVA" END AS co_municipio_prova,
        CASE WHEN "NO_MUNICIPIO_PROVA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NO_MUNICIPIO_PROVA" END AS no_municipio_prova,
        CASE WHEN "CO_UF_PROVA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "CO_UF_PROVA" END AS co_uf_prova,
        CASE WHEN "SG_UF_PROVA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "SG_UF_PROVA" END AS sg_uf_prova,
        CASE WHEN "NU_NOTA_CN" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_NOTA_CN" END AS nu_nota_cn,
        CASE WHEN "NU_NOTA_CH" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_NOTA_CH" END AS nu_nota_ch,
        CASE WHEN "NU_NOTA_LC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_NOTA_LC" END AS nu_nota_lc,
        CASE WHEN "NU_NOTA_MT" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_NOTA_MT" END AS nu_nota_mt,
        CASE WHEN "NU_NOTA_REDACAO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "NU_NOTA_REDACAO" END AS nu_nota_redacao,
        CASE WHEN "TP_PRESENCA_CN" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_PRESENCA_CN" END AS tp_presenca_cn,
        CASE WHEN "TP_PRESENCA_CH" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_PRESENCA_CH" END AS tp_presenca_ch,
        CASE WHEN "TP_PRESENCA_LC" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_PRESENCA_LC" END AS tp_presenca_lc,
        CASE WHEN "TP_PRESENCA_MT" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_PRESENCA_MT" END AS tp_presenca_mt,
        CASE WHEN "TP_LINGUA" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_LINGUA" END AS tp_lingua,
        CASE WHEN "TP_STATUS_REDACAO" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "TP_STATUS_REDACAO" END AS tp_status_redacao,
        CASE WHEN "Q001" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "Q001" END AS q001,
        CASE WHEN "Q002" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "Q002" END AS q002,
        CASE WHEN "Q003" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "Q003" END AS q003,
        CASE WHEN "Q004" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "Q004" END AS q004,
        CASE WHEN "Q005" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "Q005" END AS q005,
        CASE WHEN "Q006" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "Q006" END AS q006
    FROM exam_microdata
),
long AS (
    SELECT * FROM (SELECT id, nu_inscricao, nu_ano, tp_faixa_etaria, tp_estado_civil, tp_cor_raca, tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu, tp_escola, tp_ensino, co_municipio_esc, co_uf_esc, tp_dependencia_adm_esc, tp_localizacao_esc, tp_sit_func_esc, co_municipio_prova, co_uf_prova, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt, tp_lingua, tp_status_redacao FROM bronze)
    UNPIVOT (raw_value FOR column_name IN (nu_inscricao, nu_ano, tp_faixa_etaria, tp_estado_civil, tp_cor_raca, tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu, tp_escola, tp_ensino, co_municipio_esc, co_uf_esc, tp_dependencia_adm_esc, tp_localizacao_esc, tp_sit_func_esc, co_municipio_prova, co_uf_prova, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt, tp_lingua, tp_status_redacao))
),
kinds AS (
    SELECT * FROM (VALUES
        ('nu_inscricao', 'integer', CAST(-9223372036854775808 AS HUGEINT), CAST(9223372036854775807 AS HUGEINT)),
        ('nu_ano', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_faixa_etaria', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_estado_civil', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_cor_raca', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_nacionalidade', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_st_conclusao', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_ano_concluiu', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_escola', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_ensino', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('co_municipio_esc', 'integer', CAST(-2147483648 AS HUGEINT), CAST(2147483647 AS HUGEINT)),
        ('co_uf_esc', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_dependencia_adm_esc', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_localizacao_esc', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_sit_func_esc', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('co_municipio_prova', 'integer', CAST(-2147483648 AS HUGEINT), CAST(2147483647 AS HUGEINT)),
        ('co_uf_prova', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('nu_nota_cn', 'decimal', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_ch', 'decimal', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_lc', 'decimal', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_mt', 'decimal', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('nu_nota_redacao', 'decimal', CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)),
        ('tp_presenca_cn', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_presenca_ch', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_presenca_lc', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_presenca_mt', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_lingua', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT)),
        ('tp_status_redacao', 'integer', CAST(-32768 AS HUGEINT), CAST(32767 AS HUGEINT))
    ) AS k(column_name, kind, lo, hi)
),
texts AS (
    SELECT l.id, l.column_name, l.raw_value, k.kind, k.lo, k.hi,
           CASE WHEN k.kind = 'decimal' THEN nullif(replace(trim(l.raw_value, ' '), ',', '.'), '')
                ELSE nullif(trim(l.raw_value, ' '), '') END AS t
    FROM long l JOIN kinds k USING (column_name)
)
SELECT id, column_name, raw_value
FROM texts
WHERE t IS NOT NULL AND (
    (kind = 'integer' AND NOT coalesce(regexp_full_match(t, '[\x{20}\x{9}\x{A}\x{D}\x{B}\x{C}]*[+-]?[0-9]+[\x{20}\x{9}\x{A}\x{D}\x{B}\x{C}]*')
                                       AND TRY_CAST(trim(t, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS HUGEINT) BETWEEN lo AND hi, false))
    OR (kind = 'decimal' AND NOT coalesce(regexp_full_match(t, '[\x{20}\x{9}\x{A}\x{D}\x{B}\x{C}]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[\x{20}\x{9}\x{A}\x{D}\x{B}\x{C}]*')
                                          AND abs(TRY_CAST(trim(t, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38,2))) <= 9999.99, false))
)
