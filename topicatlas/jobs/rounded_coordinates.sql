-- Coordinates rounded half to even at four places; NaN as null.
SELECT row_ord,
       CASE WHEN CAST(x AS VARCHAR) = 'nan' THEN NULL ELSE round_even(x * 10000, 0) / 10000 + 0.0 END AS x4,
       CASE WHEN CAST(y AS VARCHAR) = 'nan' THEN NULL ELSE round_even(y * 10000, 0) / 10000 + 0.0 END AS y4
FROM map_points
