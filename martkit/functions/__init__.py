"""Column expressions. All are built-in, never raise on bad values, and ignore ANSI mode and time zone."""
