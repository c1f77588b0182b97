"""Predictive models trained on warehouse data.

Every model is a table of counts. Training is an aggregation and scoring is a join, so no model has
to fit on a single machine and results are deterministic.
"""
