"""plover: DataFrame jobs for friend graphs, business reviews, ratings, item
clustering, covariate-shift classification and keyword-filtered post sentiment.

Every public job is a function from DataFrames (or a table folder) to a
DataFrame, written with Spark SQL, Spark ML and Structured Streaming so that
Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
