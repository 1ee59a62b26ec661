"""Star schema with six dimensions and three fact tables, loaded by full refresh or incremental merge."""
