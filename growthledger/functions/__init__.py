"""Column expressions. All run in the JVM, in any session time zone, with ANSI mode on or off."""
