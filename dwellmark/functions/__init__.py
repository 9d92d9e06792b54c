"""Column expressions. They run no job and work on batch tables and streams alike."""
