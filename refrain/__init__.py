"""refrain: a PySpark engine for preparing, embedding and classifying labelled song lyrics.

The library turns raw lyrics tables into cleaned, tokenized and stemmed verses, learns
skip-gram word vectors, tunes a logistic-regression genre classifier by cross-validation,
saves it with its label list, and scores whole tables or streams.  It also fits elastic-net
regression and k-means over numeric track features.

Every operator is a function from DataFrame to DataFrame (column names are arguments);
jobs in :mod:`refrain.plans` compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
