"""DataFrame-to-DataFrame transformations.

Operators never read or write tables. Those that reuse an intermediate result checkpoint it in
the shared scratch directory, so calling them triggers Spark jobs.
"""
