"""Column expressions for timestamps, amounts, text and CSV fields. All of them run inside the JVM."""
