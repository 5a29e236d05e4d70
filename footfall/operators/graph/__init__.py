"""Analytics on undirected, unweighted graphs.

A graph is a DataFrame of distinct edges ``(src, dst)`` with ``src < dst``. Its
vertices are the endpoints of those edges.
"""
