"""Calculate, validate and report completion points for adult-education students on Spark."""

__version__ = "0.1.0"
