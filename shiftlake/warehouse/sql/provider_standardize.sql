SELECT * EXCLUDE (beds) FROM register
