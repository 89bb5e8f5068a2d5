-- Growth-map documents inside the rectangle, bounds included.
SELECT * FROM growth_map WHERE x >= -20 AND x <= 30 AND y >= -10 AND y <= 40
