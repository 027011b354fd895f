"""Table-level operators: cleaning, linking, profiling and models."""
