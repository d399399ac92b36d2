"""Predefined analyses over a data directory (see `tastemesh.sources.tables`).

A plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that write tables also
take an `output` directory, which defaults to the checkpoint directory.

Each module has a companion `<module>_sql.py` that computes the same results by brute force in
DuckDB SQL. Those queries are the reference implementation, and the tests compare the two.
"""
