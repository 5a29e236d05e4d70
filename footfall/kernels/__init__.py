"""Kernels that process tiles inside Spark tasks. They are serialized to executors by value.

These modules may import only constants from the rest of the project.
"""
