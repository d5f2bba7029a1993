"""A PySpark lakehouse for networks of air monitoring stations: raw files, bronze, silver and gold."""

__version__ = "0.1.0"
