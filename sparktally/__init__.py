"""sparktally: batch and streaming text, set, matrix and sketch jobs on Spark DataFrames.

Every operator is a function from DataFrames to a DataFrame. Jobs that read
tables from a folder live in :mod:`sparktally.plans`; continuous jobs live in
:mod:`sparktally.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
