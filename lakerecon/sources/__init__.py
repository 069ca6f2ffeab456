"""Table I/O: inputs, run outputs, persisted state and scratch storage."""
