"""tessera: predictive analytics on Spark DataFrames.

Cleaning and profiling of raw tables, calendar and window features for many
weekly series at once, seasonal decomposition, repeatable splits, class
rebalancing, regression, classification, boosted-tree forecasting, user-based
collaborative filtering and evaluation metrics. Every operator takes and
returns Spark DataFrames; column names are parameters.
"""

__version__ = "0.1.0"
