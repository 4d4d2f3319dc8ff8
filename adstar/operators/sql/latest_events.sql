SELECT * FROM w
