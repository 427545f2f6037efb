"""General-purpose DataFrame transformations.

Keys and columns are parameters, so nothing here is tied to the retail tables. Every operator stays exact
and parallel under data skew, when a single key accounts for a large share of the rows.
"""
