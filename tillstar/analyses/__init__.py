"""Warehouse analyses: KPIs, trends, products, markets and customers."""
