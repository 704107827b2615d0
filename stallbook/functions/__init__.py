"""Column expressions for money, time and text. All of them run inside the JVM."""
