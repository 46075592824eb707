"""Column expressions. Each stays inside the JVM and starts no job."""
