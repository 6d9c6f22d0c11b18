-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH typed AS (
    SELECT CAST(nullif(trim(tp_escola, ' '), '') AS SMALLINT) AS tp_escola, CASE WHEN trim(in_treineiro, ' ') = '1' THEN true WHEN trim(in_treineiro, ' ') = '0' THEN false END AS in_treineiro FROM bronze_candidates
)
SELECT DISTINCT tp_escola,
       CASE tp_escola WHEN 1 THEN 'Não respondeu' WHEN 2 THEN 'Pública' WHEN 3 THEN 'Privada' ELSE 'Desconhecido' END AS descricao_escola
FROM typed WHERE in_treineiro = false AND tp_escola IS NOT NULL
