"""Temperature and humidity analytics for room sensors, as Spark DataFrame jobs.

``sources`` reads and cleans the device feed and the rooms' CSV exports,
``functions`` holds column expressions (rounding, calendar, parsing, arrays),
``operators`` the dashboard's aggregations as DataFrame-to-DataFrame functions,
``plans`` the ready-made jobs over a folder of tables, and ``streaming`` the
incremental and streaming versions.
"""

__version__ = "0.1.0"
