"""Column expressions shared across jobs. All use built-in Spark functions and run in the JVM."""
