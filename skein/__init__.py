"""Spark jobs for text, logs and message streams.

Word statistics over text files, traffic totals from gateway logs, vehicle
track analysis (including the companion-vehicle search), message-stream
counts and file-set operations, written as DataFrame and Structured
Streaming code.  See ``skein.plans`` for the jobs over stored tables and
``skein.streaming`` for the streams.
"""
