"""Reading and writing: raw dumps, declared schemas, Avro files and versioned tables."""
