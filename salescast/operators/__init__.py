"""Operators: DataFrame-to-DataFrame steps that the query plans compose."""
