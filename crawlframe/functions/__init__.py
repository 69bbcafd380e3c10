"""Column expressions, plus two small per-record parsers (HTML and WARC) with no Spark SQL equivalent."""
