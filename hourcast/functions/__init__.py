"""Column expressions. All of them run inside the JVM and ignore the session time zone."""
