"""aerodrift: fleet-wide sensor-degradation analytics on Spark.

The library turns raw flight-recorder deliveries and stored cruise extracts
into clean sample tables, condition indicators, statistical process control,
session features, volatility labels, risk models, alerts and failure-window
forecasts.  Every step is a DataFrame-to-DataFrame function, so a job over a
whole fleet is one lazy Spark plan.

Subpackages
-----------
sources    readers and writers for the recorder, extract, fault-log and
           labelled-sample tables
functions  column-expression helpers (time parsing, indicators, the normal CDF)
operators  reusable DataFrame operators (segmentation, sessions, SPC, spectra,
           features, labels, alerts, forecasts, models)
plans      the registered jobs: each reads the tables of a data folder and
           composes operators into one result
streaming  Structured Streaming versions of the ingest and session jobs
"""

__all__ = ["session"]
