"""landml: land raw user-level exports and train binary classifiers on Spark.

The library turns three raw landing tables (a JSON profile export, a
``key=value`` feature export and a tab-separated label export) into one typed
modelling table, profiles it, encodes features and trains, tunes and compares
MLlib classifiers. Every step is a plain function over Spark DataFrames.
"""

__version__ = "0.1.0"
