-- Reference SQL (DuckDB) for a report, without its run time column; used by the tests.
WITH silver AS (
    SELECT CASE WHEN trim(in_treineiro, ' ') = '1' THEN true WHEN trim(in_treineiro, ' ') = '0' THEN false END AS in_treineiro,
           rtrim(substr(nullif(trim(sg_uf_prova, ' '), ''), 1, 2), ' ') AS sg_uf_prova,
           CAST(nullif(trim(tp_faixa_etaria, ' '), '') AS SMALLINT) AS tp_faixa_etaria,
           CAST(nullif(trim(tp_escola, ' '), '') AS SMALLINT) AS tp_escola,
           CAST(nullif(trim(co_municipio_prova, ' '), '') AS INTEGER) AS co_municipio_prova,
           CAST(CAST(nullif(replace(trim(nu_nota_mt, ' '), ',', '.'), '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) AS nu_nota_mt, CAST(CAST(nullif(replace(trim(nu_nota_cn, ' '), ',', '.'), '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) AS nu_nota_cn, CAST(CAST(nullif(replace(trim(nu_nota_ch, ' '), ',', '.'), '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) AS nu_nota_ch,
           CAST(CAST(nullif(replace(trim(nu_nota_lc, ' '), ',', '.'), '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) AS nu_nota_lc, CAST(CAST(nullif(replace(trim(nu_nota_redacao, ' '), ',', '.'), '') AS DECIMAL(38,2)) AS DECIMAL(6,2)) AS nu_nota_redacao
    FROM bronze_candidates
),
counted AS (SELECT CASE
            WHEN nu_nota_redacao IS NULL THEN '0 - Ausente/Nulo'
            WHEN nu_nota_redacao = 0 THEN '1 - Nota zero'
            WHEN nu_nota_redacao < 200 THEN '2 - Até 200'
            WHEN nu_nota_redacao < 400 THEN '3 - 200 a 399'
            WHEN nu_nota_redacao < 600 THEN '4 - 400 a 599'
            WHEN nu_nota_redacao < 800 THEN '5 - 600 a 799'
            WHEN nu_nota_redacao < 1000 THEN '6 - 800 a 999'
            ELSE '7 - Nota 1000'
        END AS faixa_nota, count(*) AS total_participantes FROM silver WHERE in_treineiro = false GROUP BY 1)
SELECT faixa_nota, CAST(substr(faixa_nota, 1, 1) AS SMALLINT) AS ordem, total_participantes,
       CAST(CAST(((20000 * (total_participantes) + (sum(total_participantes) OVER ())) // (2 * (sum(total_participantes) OVER ()))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS percentual
FROM counted
