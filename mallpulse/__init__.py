"""mallpulse: Spark jobs for shopping-mall and multi-store retail analytics.

Operators take DataFrames and return DataFrames; jobs in ``mallpulse.plans``
read tables from a folder, run operators and write results; streaming jobs
live in ``mallpulse.streaming``.
"""

__version__ = "0.1.0"
