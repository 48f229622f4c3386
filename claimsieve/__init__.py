"""claimsieve: batch data-quality checks for insurance claims on Spark.

Staged claim rows are normalised and parsed safely, checked against an
ordered list of completeness, validity, referential and duplicate rules,
routed to a trusted or a quarantine table with their reasons, logged as
per-check metrics with a severity, and summarised in reporting marts.
"""

__version__ = "0.1.0"
