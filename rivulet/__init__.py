"""rivulet: declarative streaming ETL on Spark Structured Streaming.

A pipeline is a source (files, Kafka, or several inputs joined on keys and time
ranges), an ordered list of steps (constant and timestamp columns, column
removal, SQL projections and filters, watermarks and windowed counts) and a
sink (files, Kafka, a search index or the console).  Every step is an ordinary
``DataFrame -> DataFrame`` function that works on batch and streaming frames
alike, so Catalyst sees one declarative plan per pipeline.
"""

__version__ = "0.1.0"
