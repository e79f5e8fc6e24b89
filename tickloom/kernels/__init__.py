"""NumPy kernels for model fitting that Spark's built-in functions cannot express.

Spark sorts, partitions and shuffles the ticks. Each kernel processes one bounded-size matrix at a time.
"""
