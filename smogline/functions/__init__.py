"""Column-level expressions (Column -> Column), all evaluated inside the JVM."""
