"""Sources and sinks: topic dumps, Kafka topics and the step and profile tables."""

from fallwatch.sources import tables, topics

__all__ = ["tables", "topics"]
