"""Column expressions: pure, JVM-side building blocks shared by the operators."""
