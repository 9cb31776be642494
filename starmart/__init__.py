"""starmart: a sales star schema built from raw order, customer, supplier and part extracts.

Staging, intermediate and mart models are plain DataFrame functions; builds publish the
marts into catalog namespaces, data checks run as Spark aggregations, and streaming jobs
keep the line fact and sales report current. See the README for the full list.
"""

__version__ = "0.1.0"
