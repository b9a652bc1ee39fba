SELECT * FROM accidents
