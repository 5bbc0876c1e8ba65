"""Spatial overlay analytics for vector layers on Spark.

Layers are DataFrames with attributes, a 2D WKB ``geometry`` column and a
``bbox`` struct. Sources load them from WKT or WKB columns; operators join
them on intersection or distance, dissolve them by group, and keep the
latest version of each feature; plans run the habitat overlay and woodlot
report jobs end to end.
"""

__version__ = "0.1.0"
