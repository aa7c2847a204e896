"""Column expressions shared by the operators (pure, JVM-side, no UDFs)."""
