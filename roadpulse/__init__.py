"""Traffic-incident analytics and deployment planning on Spark.

The package turns a history of road incidents into profile tables (causes,
corridors, hours, weekdays, map grid), trains and validates a road-closure
classifier and a duration regressor, scores upcoming events in bulk for
severity, staffing, staging points and diversions, projects next week's
hotspots, and triages live incidents while tracking forecast accuracy.

Every job is a ``DataFrame -> DataFrame`` function; the ``plans`` package wires
them into runnable jobs over a folder of Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
