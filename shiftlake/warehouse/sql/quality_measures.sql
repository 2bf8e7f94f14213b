SELECT * FROM raw_quality
