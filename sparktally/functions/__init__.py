"""Column expressions and small vectorized helpers shared by the operators."""
