"""Clean, explore, monitor and forecast electricity meter readings on Apache Spark."""

__version__ = "0.2.0"
