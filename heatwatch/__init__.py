"""Rule-based analysis of temperature sensor readings on Spark.

Device frames and message-bus records become validated readings; threshold
rules are evaluated per round (micro-batch, time window, frame or sensor-day);
each round is judged hot, cold, strange or comfortable; verdicts, alerts and
running reports are written as tables. Batch and streaming jobs share the same
column expressions and operators.
"""

__version__ = "0.1.0"
