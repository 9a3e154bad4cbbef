"""NumPy and Arrow kernels that run on executors. They import neither Spark nor the rest of the library."""
