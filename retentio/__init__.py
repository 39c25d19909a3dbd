"""retentio: subscription-retention analytics on Spark.

The package turns billing, plan-change and web-behaviour tables into
point-in-time labels, features and sequences; trains and scores a tree plus
LSTM ensemble; measures scores with exact ranking metrics; and turns scores
into risk levels, explanations and rule-based retention offers, in batch or
as Structured Streaming jobs.  Every job is a function from DataFrames (or a
table folder) to a DataFrame.
"""

__version__ = "0.1.0"
