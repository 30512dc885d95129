"""Mining operators: DataFrames in, DataFrames out."""
