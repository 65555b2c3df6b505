-- uses: upload_source
WITH RECURSIVE holdings AS (
    SELECT DISTINCT source, external_id FROM source_rows WHERE external_id IS NOT NULL
), overlapping AS (
    SELECT DISTINCT a.source AS one, b.source AS other
    FROM holdings AS a JOIN holdings AS b USING (external_id)
), reach(upload_id, reached) AS (
    SELECT upload_id, upload_id FROM export_uploads
    UNION
    SELECT upload_id, other FROM reach JOIN overlapping ON one = reached
), members AS (
    SELECT upload_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY upload_id
), held AS (
    SELECT group_id, count(DISTINCT external_id) AS group_orders
    FROM members LEFT JOIN holdings ON source = upload_id GROUP BY group_id
)
SELECT upload_id, group_id, group_size, group_orders FROM members JOIN held USING (group_id)
