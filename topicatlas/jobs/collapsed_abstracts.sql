-- Each whitespace run of the point abstract made one space, ends trimmed.
SELECT row_ord, trim(regexp_replace(abstract, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS abstract
FROM map_points
