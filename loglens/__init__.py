"""loglens: log, text and event-stream analytics as Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (tokenising, strict parsing, exact ratios, UDFs)
* ``operators``  reusable DataFrame-to-DataFrame building blocks (joins, rankings, samples)
* ``sources``    readers and writers (tables, files, catalog tables, JDBC)
* ``plans``      the batch jobs built from them (news report, device traffic, search, ...)
* ``streaming``  Structured Streaming versions of the message-bus and folder jobs

Every job is lazy until it has to write; nothing is collected to the Spark driver
except small, bounded summaries (counters, a handful of distinct day values).
"""

__version__ = "0.1.0"
