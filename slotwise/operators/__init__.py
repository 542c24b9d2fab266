"""The jobs: DataFrames in, DataFrame out."""
