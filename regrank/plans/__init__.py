"""The raw, typed and analytic tables, each a function of ``(spark, root)``."""
