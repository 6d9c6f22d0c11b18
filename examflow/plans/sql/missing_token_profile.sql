-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH long AS (
    SELECT * FROM (SELECT "NU_INSCRICAO" AS nu_inscricao, "NU_ANO" AS nu_ano, "TP_FAIXA_ETARIA" AS tp_faixa_etaria, "TP_SEXO" AS tp_sexo, "TP_ESTADO_CIVIL" AS tp_estado_civil, "TP_COR_RACA" AS tp_cor_raca, "TP_NACIONALIDADE" AS tp_nacionalidade, "TP_ST_CONCLUSAO" AS tp_st_conclusao, "TP_ANO_CONCLUIU" AS tp_ano_concluiu, "TP_ESCOLA" AS tp_escola, "TP_ENSINO" AS tp_ensino, "IN_TREINEIRO" AS in_treineiro, "CO_MUNICIPIO_ESC" AS co_municipio_esc, "NO_MUNICIPIO_ESC" AS no_municipio_esc, "CO_UF_ESC" AS co_uf_esc, "SG_UF_ESC" AS sg_uf_esc, "TP_DEPENDENCIA_ADM_ESC" AS tp_dependencia_adm_esc, "TP_LOCALIZACAO_ESC" AS tp_localizacao_esc, "TP_SIT_FUNC_ESC" AS tp_sit_func_esc, "CO_MUNICIPIO_PROVA" AS co_municipio_prova, "NO_MUNICIPIO_PROVA" AS no_municipio_prova, "CO_UF_PROVA" AS co_uf_prova, "SG_UF_PROVA" AS sg_uf_prova, "NU_NOTA_CN" AS nu_nota_cn, "NU_NOTA_CH" AS nu_nota_ch, "NU_NOTA_LC" AS nu_nota_lc, "NU_NOTA_MT" AS nu_nota_mt, "NU_NOTA_REDACAO" AS nu_nota_redacao, "TP_PRESENCA_CN" AS tp_presenca_cn, "TP_PRESENCA_CH" AS tp_presenca_ch, "TP_PRESENCA_LC" AS tp_presenca_lc, "TP_PRESENCA_MT" AS tp_presenca_mt, "TP_LINGUA" AS tp_lingua, "TP_STATUS_REDACAO" AS tp_status_redacao, "Q001" AS q001, "Q002" AS q002, "Q003" AS q003, "Q004" AS q004, "Q005" AS q005, "Q006" AS q006 FROM exam_microdata)
    UNPIVOT INCLUDE NULLS (token FOR column_name IN (nu_inscricao, nu_ano, tp_faixa_etaria, tp_sexo, tp_estado_civil, tp_cor_raca, tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu, tp_escola, tp_ensino, in_treineiro, co_municipio_esc, no_municipio_esc, co_uf_esc, sg_uf_esc, tp_dependencia_adm_esc, tp_localizacao_esc, tp_sit_func_esc, co_municipio_prova, no_municipio_prova, co_uf_prova, sg_uf_prova, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt, tp_lingua, tp_status_redacao, q001, q002, q003, q004, q005, q006))
)
SELECT column_name, token, count(*) AS occurrences
FROM long
WHERE token IS NULL OR token IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY column_name, token
