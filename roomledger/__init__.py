"""Room and student records on Spark: load delivered JSON files into typed tables,
report on rooms, export the reports and lay the tables out for them.

Every operator is a function of DataFrames built from native Spark expressions, so
Catalyst can prune, push down and pipeline it and the work scales with the cluster.
"""

__version__ = "0.1.0"
