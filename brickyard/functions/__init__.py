"""Column expressions: UTC time parsing and calendar fields, rule-based classes
(referrer channels, scoring and quality classes), activity bitmaps, IPv4
numbers and text rendering for property maps.  All stay inside Spark's code
generation."""
