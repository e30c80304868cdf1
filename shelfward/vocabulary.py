"""Key columns and the codes used in the seller's systems and planners' sheets.

The codes are data values: they must match the exports exactly, and are written back unchanged so
that planners recognise them.
"""

# A SKU is a physical product; an MSKU is its offer in one shop on one site.
OFFER_KEY = ("shop_site", "sku", "msku")
SHOP_OFFER_KEY = ("shop_site", "msku")
ITEM_KEY = ("scenario", *OFFER_KEY)
LISTING_KEY = ("scenario", "site", "listing")
SHIPMENT_KEY = ("order_id", "shipment_id")
LANE_KEY = ("country", "carrier", "channel", "region")

# Freight modes, fastest first. This is also the allocation priority when stock is limited.
MODES = ("express", "air", "sea")
MODE_CODES = {
    "express": "快递",
    "air": "空运",
    "sea": "海运",
    "self_pickup": "FBA自提物流",
}

# Shipment milestones, and the names of the three legs between them.
MILESTONES = ("intake", "departed", "port", "delivered")
LEG_NAMES = {"leg1": "入库-离港", "leg2": "离港-到港", "leg3": "到港-签收"}
LEGS = tuple(LEG_NAMES)

# Shipment statuses.
PICKUP = "提货中"
SHIPPED = "已出运"
RECEIVING = "入库中"
CANCELLED = "已作废"

# Transfer statuses.
APPROVED = "审核通过"
PICKED = "已拣货"
NOT_DISPATCHED = "未出库"
DISPATCHED = "已出库"

# Ship policies, and the values of yes/no cells and of the plan's replenish flag.
SHIP = "发货"
DO_NOT_SHIP = "不发货"
YES = "是"
NO = "否"
ZERO_SHARE = "该SKU销占比为0"

# Local stock is either reserved for a site or shared. Stock is borrowed from pools in this order.
SHARED = "共享"
SITE_POOLS = {
    "CA": "pool_ca",
    "DE": "pool_de",
    "JP": "pool_jp",
    "UK": "pool_uk",
    "US": "pool_us",
    "TK本地仓": "pool_tk",
}
POOLS = {**SITE_POOLS, SHARED: "pool_shared"}

# Labels used in published tables.
OUTSIDE_US = "非美国"
NO_STOCKOUT = "未发生断货"
SHORTFALL_LABEL = "缺货数:"
RESERVATION_WITHOUT_SHIPMENT = "预占单无ShipmentId"
RESERVATION_WITHOUT_ORDER = "预占单无发货单号"
DISPATCH_WITHOUT_SHIPMENT = "JP头程出库无ShipmentId"
TRANSFER_ORDER_PREFIX = "调拨单号："
