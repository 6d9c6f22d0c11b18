-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
SELECT id AS bronze_id, count(*) AS occurrences FROM bronze_candidates GROUP BY id HAVING count(*) > 1
