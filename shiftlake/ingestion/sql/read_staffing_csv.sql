SELECT * FROM delivered_staffing
