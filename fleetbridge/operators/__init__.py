"""Operators: DataFrame-to-DataFrame building blocks of the exchange jobs."""
