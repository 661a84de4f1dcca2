"""Jobs that chain operators, sources and sinks, and the catalogue of
named queries each taking ``(spark, data_root)``."""
