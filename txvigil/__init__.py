"""txvigil: transaction-health monitoring on Spark.

Upstream collectors publish one pre-aggregated metric message per system and
minute.  txvigil parses those messages, keeps the ones sent by registered
systems, labels each with a configurable health rule, derives four rounded
indicators (volume, success rate, latency, response rate), assembles a JSON
status report and routes it to a report topic.  Around that core it offers
the batch and streaming jobs a monitoring team runs on the landed data:
rejected-record quarantine, replay removal on the reading side, report
archives, daily health summaries, telemetry flattening, delimited-line
loading, mixed-format date cleaning and landing-folder housekeeping.

Everything is expressed with DataFrame operations so that Catalyst plans it
and the work scales out with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
