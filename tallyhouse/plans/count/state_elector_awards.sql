SELECT * FROM awards
