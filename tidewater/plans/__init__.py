"""Query plans: the customers/orders pipeline composed from the operators,
and one function ``(spark, folder) -> DataFrame`` per published query."""
