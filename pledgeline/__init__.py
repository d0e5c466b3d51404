"""Delivery-promise analytics on Spark: identify late order lines and attribute responsibility."""
