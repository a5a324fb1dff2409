"""Column expressions shared by the operators. All are built-ins, so they run in the JVM."""
