"""Column expressions for codes, dates and returns. All use built-in Spark functions and run in the JVM."""
