"""Load, version, validate and report on a retail data warehouse with Spark."""
