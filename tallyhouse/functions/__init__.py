"""Column expressions for ballot fields, all evaluated in the JVM."""
