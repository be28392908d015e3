"""Column expressions that use only built-in Spark functions, so they run in generated JVM code."""
