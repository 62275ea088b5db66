"""Stream writers: files, Kafka, a search index and the console."""

from rivulet.sinks.writers import (
    SINK_TYPES,
    console_writer,
    es_documents,
    es_writer,
    file_writer,
    kafka_messages,
    kafka_writer,
    sink_writer,
)

__all__ = [
    "SINK_TYPES", "console_writer", "es_documents", "es_writer", "file_writer",
    "kafka_messages", "kafka_writer", "sink_writer",
]
