"""Column expressions shared by the operators.  All stay JVM-side; none is a Python UDF."""
