"""tardy: late-delivery risk jobs on Spark.

Bronze, silver and gold layers over a landed shipment feed, Spark ML models that estimate
how likely a shipment is to miss its promised day, risk bands with recommended actions, and
the reports built on them. Everything is expressed with Spark's DataFrame, SQL, ML and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
