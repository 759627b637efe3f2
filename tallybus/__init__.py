"""tallybus: keyed text messages on Spark.

Ingest JSON publish requests and chat logs, decode and encode registry-framed
Avro envelopes, deliver topics to independent subscribers, split text into
words, and keep word counts, rankings and lookups on tables and streams.
"""
