"""Small Spark ML models that estimate parameters planners would otherwise set manually.

Each model is trained on one split of the data and scores a held-out split. The output includes the
actual value wherever it is known, so accuracy can be evaluated directly.
"""
