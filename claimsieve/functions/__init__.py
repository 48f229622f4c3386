"""Column expressions and the rule sets."""

from claimsieve.functions.columns import (
    blank,
    is_plain_amount,
    lenient_date,
    load_day,
    normalize_code,
    normalize_text,
    numeric_text,
    pct_half_up,
    plain_amount,
    severity,
    space_trim,
    strict_date,
)
from claimsieve.functions.rules import (
    DAILY_BUCKETS,
    DEFAULT_AS_OF,
    DEFAULT_RUN_AT,
    PROCEDURE_RULES,
    SCRIPT_LOGGED_CHECKS,
    SCRIPT_RULES,
    SCRIPT_TOP_BUCKETS,
    Bucket,
    Rule,
    RuleSet,
    bucket_of,
)

__all__ = [
    "DAILY_BUCKETS",
    "DEFAULT_AS_OF",
    "DEFAULT_RUN_AT",
    "PROCEDURE_RULES",
    "SCRIPT_LOGGED_CHECKS",
    "SCRIPT_RULES",
    "SCRIPT_TOP_BUCKETS",
    "Bucket",
    "Rule",
    "RuleSet",
    "blank",
    "bucket_of",
    "is_plain_amount",
    "lenient_date",
    "load_day",
    "normalize_code",
    "normalize_text",
    "numeric_text",
    "pct_half_up",
    "plain_amount",
    "severity",
    "space_trim",
    "strict_date",
]
