"""Writers for the tables the jobs produce.

Parquet is the default format; every writer takes ``fmt`` and ``options`` so
the same code can target another file or table format.
"""
