"""Column expressions shared by every job. All use built-in Spark functions and run in the JVM."""
