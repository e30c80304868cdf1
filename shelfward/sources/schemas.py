"""Schemas of the input tables, including each column's header in the source sheet."""

import re
from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition: internal name, source header and Spark type."""

    name: str
    header: str | None = None
    type: str = "string"


class MissingColumns(ValueError):
    """Raised when an input is missing columns required by its schema."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"{source} lacks the columns {', '.join(self.columns)}")


# Row number in load order across all files. Determines which of several rows is "first".
SOURCE_ROW = Field("source_row", type="bigint")
SOURCE_FILE = Field("source_file")

_TRANSFER_STATE_FIELDS = (
    Field("from_warehouse", "调出仓"),
    Field("to_warehouse", "调入仓"),
    Field("method", "物流方式"),
    Field("approval", "单据状态"),
    Field("pick_status", "拣货状态"),
    Field("dispatch_status", "出库状态"),
)

TABLES: dict[str, tuple[Field, ...]] = {
    "listing_forecasts": (
        SOURCE_ROW,
        SOURCE_FILE,
        Field("scenario"),
        Field("site", "站点"),
        Field("listing", "Listing"),
        Field("month", "月份", "date"),
        Field("monthly_units", "Listing_月度预估销量", "double"),
    ),
    "offer_shares": (
        SOURCE_ROW,
        SOURCE_FILE,
        Field("scenario"),
        Field("site", "站点"),
        Field("shop", "店铺"),
        Field("owner", "负责人"),
        Field("listing", "Listing"),
        Field("style", "款式"),
        Field("msku", "MSKU"),
        Field("sku", "积加SKU"),
        Field("tier", "规模定位"),
        Field("demand_class", "需求定位"),
        Field("ship_policy", "发货定位"),
        Field("stock_policy", "备货定位"),
        Field("style_share", "款式销占比", "double"),
        Field("sku_share", "SKU销占比", "double"),
        Field("min_order_days", "运营保底下单天数", "int"),
        Field("horizon", "总发货天数", "int"),
        Field("express_day", "快递", "int"),
        Field("air_day", "空运", "int"),
        Field("sea_day", "海运", "int"),
        Field("express_transit_days", "快递在途天数", "int"),
        Field("air_transit_days", "空运在途天数", "int"),
        Field("sea_transit_days", "海运在途天数", "int"),
        Field("express_pack_days", "快递打包时间", "int"),
        Field("air_pack_days", "空运打包时间", "int"),
        Field("sea_pack_days", "海运打包时间", "int"),
    ),
    "offer_catalog": (
        SOURCE_ROW,
        Field("shop_site", "店铺/站点"),
        Field("msku", "MSKU"),
        Field("brand", "品牌"),
        Field("fnsku", "FNSKU"),
        Field("storage_type", "仓储类型"),
        Field("category", "一级品类"),
        Field("category_a", "品类A"),
        Field("category_b", "品类B"),
    ),
    "fba_stock": (
        SOURCE_ROW,
        Field("snapshot_date", type="date"),
        Field("warehouse", "仓库"),
        Field("sku", "SKU"),
        Field("msku", "MSKU"),
        Field("inbound_processing", "货件处理中", "bigint"),
        Field("inbound_shipped", "货件已发货", "bigint"),
        Field("inbound_receiving", "货件正在接收", "bigint"),
        Field("centre_transfer", "预留-运营中心转运", "bigint"),
        Field("centre_processing", "预留-运营中心正在处理", "bigint"),
        Field("sellable", "本地可售", "bigint"),
        Field("available", "可用量", "bigint"),
        Field("age_271_330", "271~330", "bigint"),
        Field("age_331_365", "331~365", "bigint"),
        Field("age_over_365", "365+", "bigint"),
        Field("avg_7d", "平台7天日均", "double"),
        Field("avg_15d", "平台15天日均", "double"),
        Field("avg_30d", "平台30天日均", "double"),
    ),
    "product_stock": (
        Field("warehouse", "仓库"),
        Field("platform_site", "平台站点"),
        Field("sku", "SKU"),
        Field("msku", "MSKU"),
        Field("ordered", "采购量", "bigint"),
        Field("in_transit", "在途量", "bigint"),
        Field("available", "可用量", "bigint"),
        Field("reserved_unprocessed", "未处理预占", "bigint"),
        Field("reserved_processed", "已处理预占", "bigint"),
    ),
    "transfer_headers": (
        Field("transfer_id", "调拨单号"),
        *_TRANSFER_STATE_FIELDS,
        Field("planned_ship_text", "预计出运日期"),
        Field("shipment_id", "头程单/ShipmentId"),
        Field("dispatched_on", "实际出库日期", "date"),
    ),
    "transfer_lines": (
        Field("transfer_id", "调拨单号"),
        Field("platform_site", "平台站点"),
        Field("sku", "SKU"),
        Field("msku", "MSKU"),
        Field("qty", "调出数量", "bigint"),
        *_TRANSFER_STATE_FIELDS,
    ),
    "shipment_headers": (
        Field("order_id", "发货单号"),
        Field("country", "目的国家"),
        Field("destination", "目的仓"),
        Field("method", "物流方式"),
        Field("carrier", "物流商"),
        Field("status", "状态"),
        Field("pickup_text", "提货日期"),
        Field("arrived_text", "实际到仓日期"),
        Field("shipment_ids", "货件号"),
        Field("centres", "货件目的仓库"),
    ),
    "shipment_lines": (
        Field("order_id", "发货单号"),
        Field("warehouse", "仓库"),
        Field("shipment_id", "ShipmentId"),
        Field("sku", "SKU"),
        Field("msku", "MSKU"),
        Field("qty", "发货量", "bigint"),
        Field("variance", "差异量", "bigint"),
    ),
    "tracking_log": (
        SOURCE_ROW,
        Field("raw_id", "FBA ID"),
        Field("carrier", "物流商"),
        Field("country", "国家"),
        Field("channel", "物流渠道"),
        Field("freight_type", "货运方式"),
        Field("intake_text", "入库时间"),
        Field("departed_text", "离港时间"),
        Field("port_text", "到港时间"),
        Field("delivered_text", "签收时间"),
    ),
    "inspections": (
        SOURCE_ROW,
        Field("raw_id", "FBA ID"),
        Field("include", "是否纳入库存计算"),
        Field("override_text", "纳入库存计算后签收日期"),
    ),
    # Six small sheets in one table: "lanes" uses the route and leg columns, the others map a
    # lookup_key to a lookup_value.
    "logistics_settings": (
        SOURCE_ROW,
        Field("sheet"),
        Field("lookup_key"),
        Field("lookup_value"),
        Field("country", "国家"),
        Field("carrier", "物流商"),
        Field("channel", "物流渠道"),
        Field("region", "地区"),
        Field("leg1", "入库-离港"),
        Field("leg2", "离港-到港"),
        Field("leg3", "到港-签收"),
    ),
}

# Source workbook sheet name for each table. Tables not listed here use the first sheet.
SHEETS = {
    "listing_forecasts": "销量预估表-parameter",
    "offer_shares": "parameter",
    "transfer_headers": "单据数据",
    "transfer_lines": "明细数据",
    "shipment_headers": "system_发货单",
    "shipment_lines": "system_发货单明细",
    "tracking_log": "物流追踪汇总（无公式版）",
    "inspections": "汇总",
}

# Sheet names for the logistics settings, with the headers of their key and value columns.
SETTINGS_SHEETS = {
    "lanes": ("标准时效", {}),
    "regions": ("地区映射表", {"lookup_key": "FBA仓库", "lookup_value": "地区"}),
    "modes": ("物流渠道映射", {"lookup_key": "物流方式", "lookup_value": "大渠道"}),
}

_SEGMENT_HEADER_PATTERN = re.compile(r"(?:(rate_|日均)|days_|天数)([0-9]+)")


def resolve_fields(table: str, headers: Iterable[str] = ()) -> tuple[Field, ...]:
    """Return the table's fields, including any dynamic columns found in the source headers.

    Planners can add any number of numbered rate and duration columns to a forecast, so these are
    inferred from the headers and appended in numeric order.
    """
    if table != "listing_forecasts":
        return TABLES[table]
    matches = filter(None, map(_SEGMENT_HEADER_PATTERN.fullmatch, headers))
    segment_columns = sorted({(int(match[2]), match[1] is None) for match in matches})
    return TABLES[table] + tuple(
        (
            Field(f"days_{n}", f"天数{n}")
            if is_duration
            else Field(f"rate_{n}", f"日均{n}", "double")
        )
        for n, is_duration in segment_columns
    )


def to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)
