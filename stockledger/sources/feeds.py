"""Definitions of the ten source feeds and their target warehouse tables."""

from dataclasses import dataclass
from datetime import date

from stockledger.functions.amounts import AMOUNT

# Records dated before this day are never loaded.
FIRST_BUSINESS_DAY = date(2000, 1, 1)


@dataclass(frozen=True)
class Field:
    """A mapping from a source column to a warehouse column."""

    name: str
    source_name: str
    type: str = "string"
    required: bool = False

    @property
    def source_type(self) -> str:
        """The source data type. Warehouse dates are stored as timestamps in the source."""
        return "timestamp_ntz" if self.type == "date" else self.type


@dataclass(frozen=True)
class Feed:
    """A mapping from a source table to a warehouse table."""

    table: str
    fields: tuple[Field, ...]

    @property
    def source_table(self) -> str:
        return f"erp_{self.table}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable warehouse columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def source_schema(self) -> str:
        return ", ".join(
            f"{field.source_name} {field.source_type}" for field in self.fields
        )


@dataclass(frozen=True)
class Master(Feed):
    """A keyed master table with no history, fully overwritten on each refresh."""

    key: str
    may_repeat: bool = False  # whether duplicate keys are valid in the source

    @property
    def source_key(self) -> str:
        return next(
            field.source_name for field in self.fields if field.name == self.key
        )


@dataclass(frozen=True)
class Fact(Feed):
    """A fact table of dated document lines. It has no primary key, so identical lines all count.

    The first field is the document number and the second is the business timestamp.
    """

    bookmark: str  # the feed's key in sync_log
    quantity: str
    other_quantity: str | None = None

    @property
    def document(self) -> str:
        return self.fields[0].name

    @property
    def source_time(self) -> str:
        return self.fields[1].source_name


def _code_field(name: str, source_name: str | None = None) -> Field:
    return Field(name, source_name or name, required=True)


def _text_field(name: str, source_name: str | None = None) -> Field:
    return Field(name, source_name or name)


def _date_field(source_name: str, required: bool = True) -> Field:
    return Field("txn_date", source_name, "date", required)


def _price_fields(cost_column: str, retail_column: str) -> tuple[Field, Field]:
    return Field("cpu", cost_column, AMOUNT), Field("mrp", retail_column, AMOUNT)


def _quantity_field(
    name: str, source_name: str | None = None, required: bool = True
) -> Field:
    return Field(name, source_name or name, AMOUNT, required)


_LOT_FIELDS = (_code_field("barcode"), _code_field("sal_barcode"))
_STORE_LOT_FIELDS = (_code_field("store_code"), *_LOT_FIELDS)
_ROUTE_LOT_FIELDS = (
    _code_field("delivery_from", "store_code"),
    _code_field("delivery_to"),
    *_LOT_FIELDS,
)

# Table, column and bookmark names as used by the source system and the warehouse.
STORES = Master(
    "store", (_code_field("store_code"), _code_field("store_name")), key="store_code"
)
PRODUCTS = Master(
    "product_file",
    (
        _code_field("barcode"),
        _text_field("user_barcode"),
        _text_field("category", "category_name"),
        _text_field("sub_category", "sub_category_name"),
        _text_field("item_name"),
    ),
    key="barcode",
)
PRICES = Master(
    "product_stock",
    (*_LOT_FIELDS, *_price_fields("sal_cpu", "sal_price")),
    key="sal_barcode",
    may_repeat=True,
)

PURCHASES = Fact(
    "purchase_rcv_details",
    (
        _code_field("challan_no", "memo_no"),
        _date_field("purchase_date"),
        *_STORE_LOT_FIELDS,
        *_price_fields("pur_price", "sal_price"),
        _quantity_field("pur_qty"),
        _text_field("status"),
    ),
    bookmark="PurchaseRcvDetails",
    quantity="pur_qty",
)
DISPATCHES = Fact(
    "store_delivery_details",
    (
        _code_field("challan_no"),
        _date_field("delivery_date"),
        *_ROUTE_LOT_FIELDS,
        *_price_fields("cpu", "sal_price"),
        _quantity_field("del_qty"),
        _text_field("status"),
    ),
    bookmark="StoreDeliveryDetails",
    quantity="del_qty",
)
RECEIPTS = Fact(
    "store_delivery_receive",
    (
        _code_field("challan_no"),
        _date_field("receive_date"),
        *_ROUTE_LOT_FIELDS,
        *_price_fields("cpu", "sal_price"),
        _quantity_field("del_qty", required=False),
        _quantity_field("rcv_qty"),
        _text_field("status"),
    ),
    bookmark="StoreDeliveryReceive",
    quantity="rcv_qty",
    other_quantity="del_qty",
)
DAMAGE = Fact(
    "store_dml",
    (
        _code_field("challan_no", "ref_no"),
        _date_field("dml_date"),
        *_STORE_LOT_FIELDS,
        *_price_fields("cpu", "sal_price"),
        _quantity_field("dml_qty"),
        _text_field("status"),
    ),
    bookmark="StoreDml",
    quantity="dml_qty",
)
PURCHASE_RETURNS = Fact(
    "purchase_return_details",
    (
        _code_field("challan_no"),
        _date_field("rtn_dt"),
        *_STORE_LOT_FIELDS,
        *_price_fields("cpu", "sal_price"),
        _quantity_field("rtn_qty"),
        _text_field("status"),
    ),
    bookmark="PurchaseReturnDetails",
    quantity="rtn_qty",
)
ADJUSTMENTS = Fact(
    "inv_tracking_summary",
    (
        _text_field("challan_no", "sessionid"),
        _date_field("scanstartdate", required=False),
        _code_field("store_code"),
        _code_field("barcode"),
        _code_field("sal_barcode", "sbarcode"),
        *_price_fields("cpu", "mrp"),
        _quantity_field("adj_qty", "adjqty"),
    ),
    bookmark="InvTrackingSummary",
    quantity="adj_qty",
)
SALES = Fact(
    "sale",
    (
        _code_field("invoice_no"),
        _date_field("invoice_dt"),
        *_STORE_LOT_FIELDS,
        *_price_fields("cpu", "mrp"),
        _quantity_field("sale_qty", "sqty"),
        _quantity_field("rtn_qty", "rqty"),
    ),
    bookmark="Sale",
    quantity="sale_qty",
    other_quantity="rtn_qty",
)

MASTERS = (STORES, PRODUCTS, PRICES)
FACTS = (PURCHASES, DISPATCHES, RECEIPTS, DAMAGE, PURCHASE_RETURNS, ADJUSTMENTS, SALES)
FEEDS = (*MASTERS, *FACTS)
