"""fundmart: a Spark-native mutual-fund warehouse.

Raw fund feeds (fund master, daily NAV prices, investor transactions and
monthly scheme performance) are cleaned with audited rules, modelled as a
star schema with dense surrogate keys and constraint checks, and reported on.
Every step is a DataFrame function built from Spark's own expressions, so the
same plans run on a laptop and on a cluster.
"""

__version__ = "0.1.0"
