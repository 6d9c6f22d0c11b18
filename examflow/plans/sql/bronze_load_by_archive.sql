-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH numbered AS (
    SELECT source_archive, row_number() OVER (ORDER BY source_archive, line_number) AS id FROM exam_microdata
)
SELECT source_archive, count(*) AS rows, min(id) AS first_id, max(id) AS last_id
FROM numbered
GROUP BY source_archive
