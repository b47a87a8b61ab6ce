"""Column expressions for dates, money and text fields. All of them run inside the JVM."""
