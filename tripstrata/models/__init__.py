"""Fare, duration, tip, mode choice and demand models, each fitted from partial sums aggregated across tasks."""
