SELECT * FROM delivered_register
