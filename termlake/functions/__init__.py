"""Column expressions and small helpers. All except ``minhash`` use built-in functions and run inside the JVM."""
