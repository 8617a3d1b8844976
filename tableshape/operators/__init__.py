"""Table operators: each takes and returns DataFrames and starts no job of its own."""
