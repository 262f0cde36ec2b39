"""Column expressions. All run inside the JVM and are independent of ANSI mode and time zone."""
