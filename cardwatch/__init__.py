"""cardwatch: card-payment risk scoring, alerting and auditing on Spark.

Transactions arrive as bus messages. They are decoded (bad ones quarantined
with a reason), scored with four weighted rules, turned into alerts by a
label policy, and loaded insert-if-absent into three stored tables that audit
reports query. The same column expressions run as batch jobs over tables and
as Structured Streaming jobs over the bus.
"""

__version__ = "0.1.0"
