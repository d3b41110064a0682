"""Skew-resistant DataFrame transformations. No single vessel, cell or class can overload a task."""
