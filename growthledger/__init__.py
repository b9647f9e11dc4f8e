"""Revenue, advertising, experiment and survey analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` generic DataFrame transformations and
``sources`` the readers and writers. ``plans`` and ``streaming`` compose them into analyses
for a games business.
"""

__version__ = "0.1.0"
