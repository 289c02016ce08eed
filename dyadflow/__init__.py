"""dyadflow: early-warning analytics on actor-to-actor event feeds, built on Spark.

The library turns a raw news-event feed (dated events between two country
actors) into gap-free daily series per actor pair, trailing features,
forward-looking escalation labels, walk-forward validated boosted-tree risk
scores, ranked watchlists and per-feature explanations.  Every operator is a
plain function from DataFrame to DataFrame, so steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
