"""Column expressions shared by the readers and operators. All are built-in Spark
expressions, so they run inside the JVM and, where Spark allows, inside whole-stage
code generation."""
