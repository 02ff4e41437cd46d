"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

A job that writes output also takes an ``output_dir``, and overwrites only its own tables there. By
default it writes to a new directory under the shared checkpoint directory. A ``model`` argument is
the name of a model in the weights table, or the path of a saved model.

A job module's companion ``_sql`` module defines the same results in plain DuckDB SQL.
"""
