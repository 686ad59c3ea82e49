"""gridcast: day-ahead power-market analytics on Spark.

The package lands raw market readings (prices, load, generation, weather, news)
on a 15-minute grid per bidding zone, builds the feature table that the
day-ahead price forecaster trains on, scores forecasts, turns them into trade
signals and ledgers, watches the grid for supply shocks, and retrieves similar
past price events.  Every step is a DataFrame transformation keyed by
``(zone, ts)``, so the work spreads across a cluster by zone and time.

Layout:

* ``sources``    readers under declared schemas, landing of raw payloads, stores
* ``functions``  column expressions: local time, calendar, text, JSON checks
* ``operators``  reusable DataFrame -> DataFrame operators
* ``models``     the boosted-tree price forecaster (Spark ML)
* ``plans``      end-to-end plans composed from the operators
* ``streaming``  Structured Streaming versions of the landing and monitor jobs
* ``jobs``       runnable jobs over a folder of landing tables
"""

__version__ = "0.1.0"
