"""lathe: machine learning on tables with Spark.

Load and clean tabular exports, profile and correlate columns, encode
categories, make reproducible train/holdout splits, fit and tune linear,
logistic, tree, k-means and matrix-factorisation models, and return every
result (predictions, metrics, dictionaries, model descriptions) as a
DataFrame.  All heavy work runs in Spark SQL and Spark MLlib.
"""

__version__ = "0.1.0"
