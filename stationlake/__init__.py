"""Batch, streaming and forecasting jobs for an electric-vehicle charging network, built on PySpark."""

__version__ = "0.2.0"
