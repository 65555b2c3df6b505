SELECT row_id, pos_name, split_part(pos_name, ' ', 1) AS branch
FROM pos_export WHERE pos_name IS NOT NULL
