"""Reading and writing: schemas, input tables, the raw zone and stored tables."""
