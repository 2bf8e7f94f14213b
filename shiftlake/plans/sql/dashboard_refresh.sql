SELECT * FROM panels
