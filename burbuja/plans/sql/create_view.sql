SELECT * FROM vista
