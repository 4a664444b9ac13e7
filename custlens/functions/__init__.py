"""Column-level rules: text cleaning and calendar arithmetic, all JVM-side."""
