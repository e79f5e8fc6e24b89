"""Structured Streaming jobs.

Spark's keyed state would send all of a symbol's ticks in a micro-batch to a single task. Instead,
order-dependent jobs store state in a table alongside the checkpoint, prepend the relevant symbols' state
to each micro-batch, and run the batch operators on the result. Skewed symbols are then split across tasks
as usual, and streaming and batch results match by construction.
"""
