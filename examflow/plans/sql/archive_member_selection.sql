-- Reference SQL (DuckDB) over the input tables, used to test the query of the same name.
WITH latest AS (
    SELECT archive_uri, max(delivered_at) AS delivered_at FROM archive_members GROUP BY archive_uri
),
matching AS (
    SELECT m.archive_uri, m.member_path, m.position
    FROM archive_members m JOIN latest USING (archive_uri, delivered_at)
    WHERE m.member_path LIKE '%.csv' AND upper(m.member_path) LIKE '%MICRODADOS%'
)
SELECT archive_uri, arg_min(member_path, position) AS member_path, CAST(min(position) AS INTEGER) AS position
FROM matching
GROUP BY archive_uri
