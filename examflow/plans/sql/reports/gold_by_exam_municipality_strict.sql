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
)
SELECT co_municipio_prova, count(*) AS total_participantes,
       CASE WHEN count(nu_nota_mt) > 0 THEN CAST(CAST(sign(CAST(sum(nu_nota_mt * 100) AS HUGEINT)) * ((2 * abs(CAST(sum(nu_nota_mt * 100) AS HUGEINT)) + count(nu_nota_mt)) // (2 * count(nu_nota_mt))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS media_matematica, CASE WHEN count(nu_nota_redacao) > 0 THEN CAST(CAST(sign(CAST(sum(nu_nota_redacao * 100) AS HUGEINT)) * ((2 * abs(CAST(sum(nu_nota_redacao * 100) AS HUGEINT)) + count(nu_nota_redacao)) // (2 * count(nu_nota_redacao))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS media_redacao, CAST(CAST(sign(CAST(sum((coalesce(nu_nota_mt, 0) + coalesce(nu_nota_cn, 0) + coalesce(nu_nota_ch, 0) + coalesce(nu_nota_lc, 0) + coalesce(nu_nota_redacao, 0)) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((coalesce(nu_nota_mt, 0) + coalesce(nu_nota_cn, 0) + coalesce(nu_nota_ch, 0) + coalesce(nu_nota_lc, 0) + coalesce(nu_nota_redacao, 0)) * 100) AS HUGEINT)) + 5 * count(*)) // (2 * 5 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) AS media_geral,
       CAST(CAST(((20000 * (count(*) FILTER (WHERE nu_nota_mt > 700)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS perc_nota_acima_700
FROM silver WHERE in_treineiro = false AND co_municipio_prova IS NOT NULL
GROUP BY co_municipio_prova
