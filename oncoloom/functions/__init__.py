"""Column expressions. All run in the JVM, and none raises on dirty input, even in ANSI mode."""
