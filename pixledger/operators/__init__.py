"""DataFrame-to-DataFrame transformations.

Operators never read the system clock or modify tables. Most are lazy. A few eagerly run a small job to collect input
statistics, or materialize a reused intermediate result in the shared scratch directory.
"""
