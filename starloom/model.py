"""Star schema definitions and the mapping from CRM JSON fields to table columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

STRING = "string"
DOUBLE = "double"
BOOLEAN = "boolean"
INT = "int"
BIGINT = "bigint"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

# Hidden metadata column identifying the load that wrote a row. Rows without it predate all loads.
LOAD_NUMBER = "_load"


@dataclass(frozen=True)
class Field:
    """Maps a source record field to a typed target column."""

    source: str
    column: str
    type: str = STRING


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: column types in declared order and an optional primary key.

    If `within` is set, the key only has to be unique within each value of that column.
    """

    name: str
    types: Mapping[str, str]
    key: str | None = None
    within: str | None = None

    @classmethod
    def of(cls, name: str, fields: Iterable[Field]) -> Table:
        """Build a table from `fields`, using the first as the primary key."""
        types = {field.column: field.type for field in fields}
        return cls(name, types, key=next(iter(types)))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {type_}" for column, type_ in self.types.items())

    @property
    def identity(self) -> list[str]:
        """The columns that together uniquely identify a row."""
        return [column for column in (self.key, self.within) if column]

    @property
    def stamped(self) -> Table:
        """The table with the load number column appended."""
        return Table(self.name, {**self.types, LOAD_NUMBER: INT})

    @property
    def retired(self) -> Table:
        """The tombstone table: keys of replaced or deleted rows and the load that retired each."""
        return Table(
            f"{self.name}_retired", {c: self.types[c] for c in self.identity}
        ).stamped

    @property
    def is_retired_sql(self) -> str:
        """The SQL predicate under which a `retired` tombstone invalidates a `stored` row."""
        keys_match = f"stored.{self.key} = retired.{self.key}"
        if self.within:
            keys_match += f" AND stored.{self.within} <=> retired.{self.within}"
        return (
            f"{keys_match} AND zeroifnull(stored.{LOAD_NUMBER}) < retired.{LOAD_NUMBER}"
        )


@dataclass(frozen=True)
class Entity:
    """A CRM record type. Its first field is the primary key."""

    name: str
    table_name: str
    fields: tuple[Field, ...]
    # Fields that populate tables other than the entity's own.
    extra_fields: tuple[Field, ...] = ()
    # Line item fields, if the entity's records have nested line items.
    line_fields: tuple[Field, ...] = ()
    # False if the source always returns a full snapshot, so no watermark applies.
    incremental: bool = True

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def source_fields(self) -> tuple[Field, ...]:
        return self.fields + self.extra_fields

    @property
    def table(self) -> Table:
        return Table.of(self.table_name, self.fields)

    @property
    def staged(self) -> Table:
        """The entity's staging table. Only records from API pages have `page_id` and `position`."""
        return Table(
            f"stg_{self.name}",
            {
                "data": STRING,
                "extracted_at": TIMESTAMP,
                "page_id": BIGINT,
                "position": INT,
            },
        )


MODIFIED_DATE = Field("modified_date", "modified_date", TIMESTAMP)

CUSTOMERS = Entity(
    "customers",
    "dim_customers",
    (
        Field("id", "customer_id"),
        Field("account_number", "customer_code"),
        Field("account_name", "customer_name"),
        Field("billing_address", "address"),
        Field("billing_province", "province"),
        Field("office_tel", "mobile"),
        Field("office_email", "email"),
        Field("account_type", "account_type"),
        Field("tax_code", "tax_code"),
        Field("owner_name", "owner_name"),
        Field("organization_unit_name", "organization_unit"),
        MODIFIED_DATE,
    ),
)

CONTACTS = Entity(
    "contacts",
    "dim_contacts",
    (
        Field("id", "contact_id"),
        Field("contact_name", "contact_name"),
        Field("mobile", "mobile"),
        Field("email", "email"),
        Field("title", "job_title"),
        Field("account_code", "account_code"),
        Field("owner_name", "owner_name"),
        Field("organization_unit_name", "organization_unit"),
        MODIFIED_DATE,
    ),
)

PRODUCTS = Entity(
    "products",
    "dim_products",
    (
        Field("id", "product_id"),
        Field("product_code", "product_code"),
        Field("product_name", "product_name"),
        Field("product_category", "category"),
        Field("usage_unit", "unit"),
        Field("unit_price", "unit_price", DOUBLE),
        Field("product_properties", "product_properties"),
        MODIFIED_DATE,
    ),
)

STOCKS = Entity(
    "stocks",
    "dim_stocks",
    (
        Field("async_id", "stock_id"),
        Field("stock_code", "stock_code"),
        Field("stock_name", "stock_name"),
        MODIFIED_DATE,
    ),
    incremental=False,
)

# The order field that holds the line items, and the fields of each line item.
LINE_ITEMS_FIELD = "sale_order_product_mappings"
LINE_FIELDS = (
    Field("id", "order_item_id"),
    Field("product_code", "product_code"),
    Field("amount", "quantity", DOUBLE),
    Field("price", "unit_price", DOUBLE),
    Field("discount", "discount_amount", DOUBLE),
    Field("tax", "tax_amount", DOUBLE),
    Field("total", "total_amount", DOUBLE),
    Field("is_promotion", "is_promotion", BOOLEAN),
)
LINE_COLUMNS = tuple(field.column for field in LINE_FIELDS)

ORDERS = Entity(
    "sale_orders",
    "fact_sale_orders",
    (
        Field("id", "sale_order_id"),
        Field("sale_order_no", "sale_order_no"),
        Field("sale_order_date", "order_date", DATE),
        Field("account_code", "customer_code"),
        Field("contact_code", "contact_code"),
        Field("employee_code", "employee_code"),
        Field("approved_status", "status"),
        Field("total_summary", "total_amount", DOUBLE),
        Field("discount_summary", "total_discount", DOUBLE),
        Field("tax_summary", "total_vat", DOUBLE),
        MODIFIED_DATE,
    ),
    extra_fields=(Field("recorded_sale_users_name", "employee_name"),),
    line_fields=LINE_FIELDS,
)

ORDER_AMOUNTS = ("total_amount", "total_discount", "total_vat")

ENTITIES = (CONTACTS, CUSTOMERS, PRODUCTS, ORDERS, STOCKS)
ENTITY_NAMES = [entity.name for entity in ENTITIES]
STAGED_BATCHES = tuple(entity.staged for entity in ENTITIES)

DIM_CUSTOMERS = CUSTOMERS.table
DIM_CONTACTS = CONTACTS.table
DIM_PRODUCTS = PRODUCTS.table
DIM_STOCKS = STOCKS.table
FACT_ORDERS = ORDERS.table

DIM_EMPLOYEES = Table(
    "dim_employees",
    {"employee_code": STRING, "employee_name": STRING, "modified_date": TIMESTAMP},
    key="employee_code",
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": DATE,
        "day": INT,
        "month": INT,
        "year": INT,
        "day_of_week": INT,
        "iso_dw": INT,
        "week_of_year": INT,
        "quarter": INT,
    },
    key="date_key",
)

FACT_LINES = Table(
    "fact_sale_order_items",
    {
        "order_item_id": STRING,
        "sale_order_id": STRING,
        **{field.column: field.type for field in LINE_FIELDS[1:]},
        "modified_date": TIMESTAMP,
    },
    key="order_item_id",
    within="sale_order_id",
)

# Current order lines, quarantined until their late-arriving product is loaded.
QUARANTINED_LINES = Table(
    "held_order_items",
    {**FACT_LINES.types, "extracted_at": TIMESTAMP, "line_position": INT},
    key="order_item_id",
    within="sale_order_id",
)

STAR_SCHEMA = (
    DIM_DATE,
    DIM_CUSTOMERS,
    DIM_CONTACTS,
    DIM_PRODUCTS,
    DIM_STOCKS,
    DIM_EMPLOYEES,
    FACT_ORDERS,
    FACT_LINES,
)

# One high watermark per entity, in UTC.
WATERMARKS = Table(
    "etl_metadata", {"table_name": STRING, "last_modified": TIMESTAMP}, key="table_name"
)

# One row per CRM API response.
PAGES = Table(
    "api_pages",
    {
        "page_id": BIGINT,
        "listing_id": BIGINT,
        "entity": STRING,
        "page_no": INT,
        "fetched_at": TIMESTAMP,
        "body": STRING,
    },
    key="page_id",
)

# A log of each run's rejected or unparseable data. Rows populate only the applicable columns.
REJECTS = Table(
    "rejects",
    {
        "entity": STRING,
        "extracted_at": TIMESTAMP,
        "reason": STRING,
        "page_id": BIGINT,
        "position": INT,
        "record_key": STRING,
        "line_position": INT,
        "order_item_id": STRING,
        "field": STRING,
        "value": STRING,
        "data": STRING,
    },
)
