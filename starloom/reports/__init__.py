"""Warehouse reports on sales, customers, shipping and stock."""
