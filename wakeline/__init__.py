"""Vessel track analytics and fishing-gear classification on PySpark.

A *fix* is one position report, a *track* is one vessel's fixes, and a *step* connects two consecutive fixes.
"""

__version__ = "0.1.0"
