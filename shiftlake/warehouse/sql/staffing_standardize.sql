SELECT * FROM staffing
