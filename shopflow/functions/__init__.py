"""Column expressions shared by the jobs. All of them are built-in Spark expressions unless a
docstring says otherwise, so they stay inside whole-stage code generation."""
