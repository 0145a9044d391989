"""Column expressions: text cleaning, clipping and size-checked broadcasts."""
