"""tidewater: Spark-native ingestion, change capture, merging, data quality,
masking and star modelling for a customers/orders platform.

Every operator is a function from DataFrames to DataFrames; the query
functions in ``tidewater.plans`` compose them over a folder of tables.
"""

__version__ = "0.1.0"
