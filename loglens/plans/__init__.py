"""Batch jobs built from the operators: news report, traffic, search, sales, text,
students, message-bus records and storage."""
