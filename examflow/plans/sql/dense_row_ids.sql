-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
SELECT source_archive, line_number, row_number() OVER (ORDER BY source_archive, line_number) AS row_id
FROM exam_microdata
