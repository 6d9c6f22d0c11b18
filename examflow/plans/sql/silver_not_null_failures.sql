-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
SELECT id AS bronze_id, 'nu_inscricao' AS column_name FROM bronze_candidates WHERE nullif(trim(nu_inscricao, ' '), '') IS NULL
UNION ALL
SELECT id, 'sg_uf_prova' FROM bronze_candidates WHERE nullif(trim(sg_uf_prova, ' '), '') IS NULL
