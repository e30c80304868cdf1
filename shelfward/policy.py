"""Business rules that a seller can configure without code changes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

# Planning horizon in days for short-tail, mid-tail, long-tail and iterating products.
TIER_HORIZONS = {"短尾": 120, "中尾": 120, "长尾": 105, "迭代": 105}

# Third-party overseas warehouses whose names lack an overseas marker.
PARTNER_WAREHOUSES = ("易速达美东GA仓", "顺丰SF")


@dataclass(frozen=True)
class Policy:
    """Thresholds, warehouse roles and scenario names. All durations are in days."""

    # No new freight can arrive by express_day; express covers up to air_day, air up to sea_day.
    express_day: int = 5
    air_day: int = 20
    sea_day: int = 60
    tier_horizons: Mapping[str, int] = field(default_factory=TIER_HORIZONS.copy)

    # Horizon for each days-of-cover metric.
    on_hand_cover_horizon: int = 165
    fba_cover_horizon: int = 135
    all_cover_horizon: int = 165

    # Unreceived units are still expected if the shipment arrived within this many days.
    receiving_credit_days: int = 7
    overdue_grace_days: int = 7
    stale_reservation_days: int = 15
    dispatched_air_days: int = 15
    dispatched_other_days: int = 25

    # Marketplace stock that is never replenished: resale offers and the Mexican mirror of US stock.
    resale_marker: str = "amzn"
    ignored_fba_marker: str = "MX_FBA"

    # The seller's warehouses are classified by substring matches on their names.
    factory_warehouse: str = "供应商成品本地仓"
    stock_markers: Sequence[str] = (
        "广州仓",
        "海外仓",
        "B端",
        "TK本地仓",
        *PARTNER_WAREHOUSES,
    )
    hub_markers: Sequence[str] = ("广州仓",)
    overseas_markers: Sequence[str] = ("海外", *PARTNER_WAREHOUSES)
    wholesale_markers: Sequence[str] = ("B端",)

    # Shared stock in this warehouse belongs to a separate sales channel.
    channel_warehouse: str = "TK本地仓"
    channel_owner: str = "TIKTOK:TK本地仓:TK本地仓"

    # The report shows main_scenario in full and compares base_scenario with the others.
    main_scenario: str = "base_ca"
    base_scenario: str = "base"
    compared_scenarios: Sequence[str] = ("last15", "last30", "last60")

    def __post_init__(self):
        for setting in fields(self):
            value = getattr(self, setting.name)
            if setting.type in (int, str) and not isinstance(value, setting.type):
                raise ValueError(
                    f"{setting.name} must be of type {setting.type.__name__}, not {value!r}"
                )
            if setting.type is not str and isinstance(value, str):
                raise ValueError(f"{setting.name} must be a collection, not {value!r}")


DEFAULT_POLICY = Policy()
