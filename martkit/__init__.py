"""Turn messy retail and review feeds into clean data marts and reports on Spark."""

__version__ = "0.1.0"
