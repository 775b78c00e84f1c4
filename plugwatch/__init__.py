"""plugwatch: appliance power monitoring on Spark.

Smart plugs post their watts about every ten seconds.  This package turns
the broker records of those posts into typed readings, joins them to the
registry of rooms and plugs, serves a state per reading (OFF, DISCONNECTED,
Active, Idle, Strange), bills energy per plug-minute and per hour, trains
the appliance-state classifier, maintains the registry from change
requests, and answers the monitoring dashboard's questions.

Every step is a DataFrame -> DataFrame function, so the same code runs in
batch and in Structured Streaming.
"""

__version__ = "0.1.0"
