"""Column expressions shared by the jobs. All of them are built-ins that run inside the JVM."""
