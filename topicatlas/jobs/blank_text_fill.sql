-- Placeholders for null or empty metadata text fields.
SELECT row_id,
       CASE WHEN title IS NULL OR title = '' THEN 'Untitled' ELSE title END AS title,
       CASE WHEN session_title IS NULL OR session_title = '' THEN 'N/A' ELSE session_title END AS session_title,
       CASE WHEN session_type IS NULL OR session_type = '' THEN 'N/A' ELSE session_type END AS session_type
FROM abstract_meta
