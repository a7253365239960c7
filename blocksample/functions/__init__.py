"""Column expressions shared by the jobs: hashing, parsing and statistics."""
