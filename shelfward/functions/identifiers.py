"""Convert shop and shipment identifiers between source system formats.

The canonical shop identifier is ``SHOP:SITE``. The marketplace uses ``SHOP:SITE_FBA`` for the
shop's warehouse, and the seller's inventory system uses ``PLATFORM:SHOP:SITE``.
"""

from shelfward.functions.text import clean_text
from shelfward.vocabulary import SHARED

SHIPMENT_ID_LENGTH = 12
PLATFORM_PREFIX = "AMAZON:"


def build_shop_site(shop: str, site: str) -> str:
    """Build the ``SHOP:SITE`` key, or return null if either part is null."""
    return f"concat({shop}, ':', {site})"


def warehouse_shop_site(warehouse: str) -> str:
    """Map a marketplace warehouse to ``SHOP:SITE``. Pan-European stock is planned under DE."""

    def drop_suffix(suffix_length: int) -> str:
        return f"left({warehouse}, length({warehouse}) - {suffix_length})"

    return f"""CASE
        WHEN endswith({warehouse}, ':EU_FBA') THEN concat({drop_suffix(7)}, ':DE')
        WHEN endswith({warehouse}, '_FBA') THEN {drop_suffix(4)}
        WHEN endswith({warehouse}, ':EU') THEN concat({drop_suffix(3)}, ':DE')
        ELSE {warehouse} END"""


def fba_warehouse(shop_site: str) -> str:
    """Return the marketplace (FBA) warehouse name for a shop."""
    return f"concat({shop_site}, '_FBA')"


def is_fba(warehouse: str) -> str:
    """Check whether the warehouse is a marketplace (FBA) warehouse."""
    return f"contains({warehouse}, 'FBA')"


def warehouse_country(warehouse: str) -> str:
    """Extract the two-character country code after the last colon, or '' if there is no colon."""
    return f"if(contains({warehouse}, ':'), left(substring_index({warehouse}, ':', -1), 2), '')"


def owner_shop_site(owner: str) -> str:
    """Extract ``SHOP:SITE`` from a local stock owner. The shared stock label is unchanged."""
    return f"if({owner} = '{SHARED}', {owner}, substring({owner}, {len(PLATFORM_PREFIX) + 1}))"


def owner_site(owner: str) -> str:
    """Extract the site from a local stock owner. The shared stock label is unchanged."""
    return f"substring_index({owner}, ':', -1)"


def tracked_shipment_id(raw_id: str) -> str:
    """Extract the leading shipment id from a tracking entry, dropping waybills and remarks."""
    return f"left({clean_text(raw_id)}, {SHIPMENT_ID_LENGTH})"


def mentioned_shipment_id(remarks: str) -> str:
    """Extract the first shipment id from free text, or return null if there is none."""
    return f"regexp_substr({remarks}, 'FBA[0-9A-Z]+')"
