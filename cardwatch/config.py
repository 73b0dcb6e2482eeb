"""Rules, alert policy, value domains and topic names.

Everything here is a plain frozen value with defaults that reproduce the
scoring service's behaviour. Jobs take these objects as parameters, so a
what-if run or a new rule version never edits code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Topic names of the message bus.
TRANSACTIONS_TOPIC = "transactions"
RISK_SCORES_TOPIC = "risk_scores"
ALERTS_TOPIC = "alerts"

# Signal names, in the order they are listed in a risk event's `reasons`.
HIGH_AMOUNT = "HIGH_AMOUNT"
FOREIGN_COUNTRY = "FOREIGN_COUNTRY"
NEW_DEVICE = "NEW_DEVICE"
ATM_ANOMALY = "ATM_ANOMALY"
SIGNAL_ORDER = (HIGH_AMOUNT, FOREIGN_COUNTRY, NEW_DEVICE, ATM_ANOMALY)

# Risk labels, lowest first.
LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"
RISK_LABELS = (LOW, MEDIUM, HIGH)


@dataclass(frozen=True)
class RuleSet:
    """The four weighted rules and the label thresholds.

    Weights and thresholds are integer points out of 100 so that sums and
    comparisons are exact; the published score is points / 100.
    """

    high_amount_threshold: float = 800.0
    high_amount_points: int = 40
    home_country: str = "US"
    foreign_country_points: int = 30
    new_device_points: int = 20
    atm_type: str = "atm_withdrawal"
    atm_amount_threshold: float = 500.0
    atm_points: int = 30
    score_cap_points: int = 100
    high_label_points: int = 70
    medium_label_points: int = 30
    # Text mixed into derived risk event ids; None keeps the original ids.
    version: str | None = None

    def with_high_amount(self, threshold: float) -> "RuleSet":
        return replace(self, high_amount_threshold=float(threshold))


DEFAULT_RULES = RuleSet()


@dataclass(frozen=True)
class AlertPolicy:
    """Risk label -> (severity, action). Labels outside the map give no alert."""

    entries: tuple[tuple[str, str, str], ...] = (
        # label, severity, action
        ("LOW", "INFO", "LOG_ONLY"),
        ("MEDIUM", "WARNING", "REVIEW_TRANSACTION"),
        ("HIGH", "CRITICAL", "BLOCK_CARD"),
    )

    @property
    def labels(self) -> list[str]:
        return [label for label, _, _ in self.entries]


DEFAULT_POLICY = AlertPolicy()

# Verdict shown to a form submitter for each alert severity.
VERDICT_BY_SEVERITY = (
    ("INFO", "accepted"),
    ("WARNING", "flagged"),
    ("CRITICAL", "blocked"),
)
TIMED_OUT = "timed_out"
VERDICT_TIMEOUT_SECONDS = 30

# Transaction types and the merchant categories the submission form allows for each.
MERCHANTS_BY_TYPE = (
    ("pos_purchase", ("grocery", "fuel", "pharmacy", "restaurant", "clothing")),
    ("online_purchase", ("e-commerce", "digital_goods", "online_marketplace")),
    ("subscription", ("streaming", "saas", "news", "fitness")),
    ("high_value_retail", ("electronics", "jewelry", "luxury_goods", "appliances")),
    ("atm_withdrawal", ("atm",)),
    ("international_purchase", ("travel", "duty_free", "foreign_retail", "hotel")),
)

# Home country followed by the foreign countries the card simulator plants.
HOME_COUNTRY = "US"
FOREIGN_COUNTRIES = ("GB", "NG", "RU", "CN", "BR", "IN", "MX", "JP", "DE", "AE")
FORM_COUNTRIES = (HOME_COUNTRY,) + FOREIGN_COUNTRIES
MIN_FORM_AMOUNT = 0.01


@dataclass(frozen=True)
class FraudPatterns:
    """Rates and value ranges of the four planted fraud patterns."""

    high_value_rate: float = 0.10
    high_value_amount: tuple[float, float] = (800.0, 2500.0)
    high_value_types: tuple[str, ...] = ("online_purchase", "high_value_retail")
    high_value_merchants: tuple[str, ...] = ("electronics", "e-commerce", "luxury_goods")
    foreign_rate: float = 0.08
    foreign_countries: tuple[str, ...] = FOREIGN_COUNTRIES
    new_device_rate: float = 0.06
    atm_rate: float = 0.04
    atm_amount: tuple[float, float] = (500.0, 2000.0)
    atm_foreign_rate: float = 0.5
    atm_type: str = "atm_withdrawal"
    atm_merchant: str = "atm"


DEFAULT_PATTERNS = FraudPatterns()


@dataclass(frozen=True)
class StoreLimits:
    """Column limits of the three stored tables (characters, decimal digits)."""

    card_id: int = 50
    country: int = 10
    device_id: int = 50
    risk_label: int = 20
    severity: int = 20
    action: int = 50
    amount_integer_digits: int = 10


DEFAULT_LIMITS = StoreLimits()


# Report name of each stored table, and the file it lives in.
STORE_TABLE_NAMES = (("transactions", "txn_store"), ("risk_scores", "risk_store"), ("alerts", "alert_store"))
