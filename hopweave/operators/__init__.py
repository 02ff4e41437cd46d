"""Table-level operators that take DataFrames or graphs and return DataFrames."""
