"""Column expressions for cleaning and parsing text, numbers, times and JSON. All run in the JVM."""
