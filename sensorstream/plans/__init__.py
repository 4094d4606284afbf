"""Whole queries: batch plans over landed tables and bounded streaming runs."""
