"""Warehouse jobs: dimension and fact loads, reports and analyses."""
