"""Column-level building blocks: pure expressions that work on batch and streaming frames alike."""
