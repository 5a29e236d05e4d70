"""Executor-side code. It is pickled by value, so it must not import other footfall packages."""
