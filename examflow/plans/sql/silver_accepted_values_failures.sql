-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH typed AS (SELECT rtrim(substr(nullif(trim(tp_sexo, ' '), ''), 1, 1), ' ') AS tp_sexo FROM bronze_candidates)
SELECT tp_sexo, count(*) AS occurrences FROM typed WHERE tp_sexo IS NOT NULL AND tp_sexo NOT IN ('M', 'F') GROUP BY tp_sexo
