"""Column expressions shared by the jobs: time arithmetic, rates, key lists and
lookup-reply decoding.  All of them are built-in Spark expressions, so they stay
inside whole-stage code generation."""
