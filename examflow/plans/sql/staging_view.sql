-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
SELECT * FROM bronze_candidates
