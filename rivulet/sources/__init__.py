"""Stream readers: files (any Spark format, declared schema) and Kafka."""

from rivulet.sources.files import file_stream, read_source, table_stream

__all__ = ["file_stream", "read_source", "table_stream"]
