-- Topic-map rows whose code is one of the chosen codes.
SELECT * FROM topic_map WHERE topic_code IN ('-1', '07', '42')
