"""Column expressions composed from built-in Spark functions; nothing here triggers a Spark job."""
