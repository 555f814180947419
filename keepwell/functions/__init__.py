"""Column expressions used across the jobs. Each returns a Column and runs inside the JVM
unless its docstring says it needs Python (only the edit distance and JSON repair do)."""
