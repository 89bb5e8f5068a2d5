-- The raw year truncated toward zero; 0 when null or NaN.
SELECT row_id,
       CAST(trunc(coalesce(CASE WHEN CAST(years AS VARCHAR) = 'nan' THEN NULL ELSE years END, 0)) AS BIGINT) AS year
FROM abstract_meta
