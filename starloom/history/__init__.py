"""Maintain, repair and query product history as a type 2 slowly changing dimension (SCD2)."""
