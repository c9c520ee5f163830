"""fleetlens: workload analytics for data-center cluster traces on Apache Spark.

The library turns machine, container and batch-job records into cohort
classifications, utilization series, reservation comparisons, duration
distributions and data-quality reports.  Every function takes and returns
Spark DataFrames; nothing collects fact rows to the driver.
"""

__version__ = "0.1.0"
