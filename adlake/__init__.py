"""adlake: an advertising click lake on Spark.

Clicks arrive as JSON records on a log; streams archive every record as
bronze and parse, type and validate clicks into silver; a batch refresh
aggregates silver into gold, clicks and revenue per campaign per five minutes.
"""

__version__ = "0.1.0"
