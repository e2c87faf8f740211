"""Column expressions and driver-side constants shared by the operators."""
