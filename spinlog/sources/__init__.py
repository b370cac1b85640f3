"""Reading and writing: declared schemas, landed files, the warehouse and published tables."""
