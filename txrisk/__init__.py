"""txrisk: payment-transaction risk scoring on Apache Spark.

The library lands raw JSON transaction files (bronze), enriches them with the
customer table and raises rule flags (silver), turns the flags into a severity
and an account-lock decision (gold), and builds analyst reports, account state,
label-based quality measures and reproducible test data on top of those layers.

Every transformation is a plain DataFrame function, so the same code serves
batch jobs and Structured Streaming queries.
"""

from txrisk.config import LayerConfig, RuleConfig

__all__ = ["LayerConfig", "RuleConfig"]
