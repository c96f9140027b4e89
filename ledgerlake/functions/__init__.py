"""Column expressions for money, dates, text and statistics. All of them run inside the JVM."""
