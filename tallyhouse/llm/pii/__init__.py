"""PII detection and redaction in pure Spark SQL, using fixed rules plus boosted trees for cases the rules miss."""
