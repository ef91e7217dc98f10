"""Operators for preparing text corpora: cleaning, de-duplicating, scoring,
mixing and encoding documents with Spark. Each module holds one operator; nothing outside this
subpackage imports it."""
