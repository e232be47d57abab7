"""Frozen settings: rule thresholds and the layout of the layered tables."""

from __future__ import annotations

from dataclasses import dataclass, field

# The five rule flags of the silver layer, in their column order.
FLAG_COLUMNS = (
    "flag_night_time",
    "flag_high_amount",
    "flag_pin_mistake",
    "flag_category",
    "flag_country",
)

# Categories that raise the category flag; compared exactly (case matters).
HIGH_RISK_CATEGORIES = ("GAMBLING", "BLACK-MARKET", "LUXURY")


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the five silver rules and the gold scoring."""

    night_first_hour: int = 0
    night_last_hour: int = 5
    amount_base: float = 1000.0
    amount_exponent: float = 2.0
    pin_allowed: int = 1
    risky_categories: tuple[str, ...] = HIGH_RISK_CATEGORIES
    home_country: str = "NL"
    medium_flags: int = 2
    high_flags: int = 3
    lock_min_flags: int = 3


@dataclass(frozen=True)
class LayerConfig:
    """Where the bronze, silver and gold tables, checkpoints and schemas live.

    ``root`` is a folder on shared storage (on a cluster, derive it from
    ``spark.checkpoint.dir``). Tables are external tables whose files live in
    generation folders under ``root``; a reset moves the layers to a new
    generation instead of deleting files.
    """

    root: str
    table_format: str = "parquet"
    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"
    customers_table: str = "bank_customers"
    landed_table: str = "landed_lines"
    bronze_table: str = "transactions"
    quarantine_table: str = "quarantine"
    silver_table: str = "transactions_core"
    gold_table: str = "flagged_transactions"
    rules: RuleConfig = field(default_factory=RuleConfig)
    max_files_per_trigger: int | None = None
    broadcast_max_rows: int = 5_000_000

    def qualified(self, layer: str) -> str:
        db, table = {
            "customers": (self.bronze_db, self.customers_table),
            "landed": (self.bronze_db, self.landed_table),
            "bronze": (self.bronze_db, self.bronze_table),
            "quarantine": (self.bronze_db, self.quarantine_table),
            "silver": (self.silver_db, self.silver_table),
            "gold": (self.gold_db, self.gold_table),
        }[layer]
        return f"{db}.{table}"
