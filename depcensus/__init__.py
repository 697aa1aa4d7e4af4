"""A census of package dependencies on Spark: which packages used which libraries on each day."""

__version__ = "0.1.0"
