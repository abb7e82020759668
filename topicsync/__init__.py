"""topicsync: synchronize two topics of JSON messages with Spark.

One combined record per key once both sides have delivered it, the latest
waiting record kept, later records dropped, and delay records for keys whose
counterpart is overdue in event time; on tables (``operators.sync``) and on
streams (``streaming.job``). See the README for the rules.
"""

__version__ = "0.1.0"
