"""Column expressions for names, locations, JSON documents, tags and SQL statements. No UDFs."""
