"""Algorithms over a graph given as a DataFrame of distinct (src_key, dst_key) links."""
