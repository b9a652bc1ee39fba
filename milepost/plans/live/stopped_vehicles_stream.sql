SELECT * FROM stops
