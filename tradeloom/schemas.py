"""Explicit schemas for the responses, their records and the keyed tables. Schemas are never inferred."""

from dataclasses import dataclass, replace

# A poll covers one account in one cycle. Records arrive ordered by poll and page, and this arrival
# order, never a date column, determines precedence between records with the same key.
POLL_KEY = ("cycle", "account_ord")
ARRIVAL_ORDER = (*POLL_KEY, "page_no", "pos")

# Service API constants: HTTP status codes, request sizes and the wait when a rate-limited response specifies none.
OK = 200
BAD_REQUEST = 400
UNAUTHORIZED = 401
FORBIDDEN = 403
NOT_FOUND = 404
RATE_LIMITED = 420
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500
FULL_PAGE_RECORDS = 2500
IDS_PER_NAME_REQUEST = 1000
DEFAULT_WAIT_SECONDS = 60

# The contract types that have items, and the name service's category for item types.
ITEM_CONTRACT_TYPES = ("item_exchange", "auction")
ITEM_CATEGORY = "inventory_type"


@dataclass(frozen=True)
class Field:
    """A field of a JSON record. ``default`` applies only to a missing key, never to an explicit null."""

    key: str
    type: str
    required: bool = False
    nullable: bool = True
    default: bool | float | str | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class RecordSchema:
    """The schema used to parse a feed's records. Validation errors are reported in field order."""

    feed: str
    id_key: str
    fields: tuple[Field, ...]

    def keys_of(self, *types: str) -> tuple[str, ...]:
        return tuple(field.key for field in self.fields if field.type in types)


TRANSACTION_RECORD = RecordSchema(
    "transactions",
    "transaction_id",
    (
        Field("type_id", "bigint", required=True),
        Field("transaction_id", "bigint", required=True, nullable=False),
        Field("date", "timestamp_ntz", required=True, nullable=False),
        Field("unit_price", "double", required=True),
        Field("quantity", "int", required=True),
        Field("client_id", "bigint", required=True),
        Field("location_id", "bigint", required=True),
        Field("is_buy", "boolean", required=True),
    ),
)

CONTRACT_RECORD = RecordSchema(
    "contracts",
    "contract_id",
    (
        Field("contract_id", "bigint", required=True, nullable=False),
        Field("issuer_id", "bigint", required=True),
        Field("issuer_corporation_id", "bigint", required=True),
        Field("date_issued", "timestamp_ntz", required=True, nullable=False),
        Field("assignee_id", "bigint"),
        Field("acceptor_id", "bigint"),
        Field("start_location_id", "bigint"),
        Field("end_location_id", "bigint"),
        Field("type", "string", max_length=50),
        Field("status", "string", max_length=50),
        Field("title", "string", max_length=255, default=""),
        Field("for_corporation", "boolean", default=False),
        Field("availability", "string", max_length=50),
        Field("date_expired", "timestamp_ntz"),
        Field("date_accepted", "timestamp_ntz"),
        Field("date_completed", "timestamp_ntz"),
        Field("days_to_complete", "int"),
        Field("price", "double", default=0),
        Field("reward", "double", default=0),
        Field("collateral", "double", default=0),
        Field("buyout", "double", default=0),
        Field("volume", "double", default=0),
    ),
)

ITEM_RECORD = RecordSchema(
    "items",
    "record_id",
    (
        Field("type_id", "bigint", required=True),
        Field("record_id", "bigint", required=True, nullable=False),
        Field("quantity", "int", default=1),
        Field("raw_quantity", "int"),
        Field("is_included", "boolean", default=True),
        Field("is_singleton", "boolean", default=False),
    ),
)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, flat schema and, if it has a key, its upsert rules.

    The ``updates`` columns take the latest row's values and all others keep the first row's. If
    ``version_by`` is set, a row never replaces one with a higher value in that column.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    updates: tuple[str, ...] = ()
    version_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def frozen(self) -> tuple[str, ...]:
        return tuple(column for column in self.values if column not in self.updates)

    def updating_all(self) -> "Table":
        """Return a copy of this definition in which upserts update every non-key column."""
        return replace(self, updates=self.values)


TRANSACTIONS = Table(
    "market_transactions",
    "transaction_id bigint, character_id bigint, date timestamp_ntz, type_id bigint, type_name string, "
    "unit_price double, quantity int, client_id bigint, location_id bigint, is_buy_order boolean",
    key=("transaction_id",),
).updating_all()

# The transaction table schema from before multi-account polling was supported.
LEGACY_TRANSACTIONS = Table(
    TRANSACTIONS.name,
    TRANSACTIONS.schema.replace("character_id bigint, ", ""),
    TRANSACTIONS.key,
).updating_all()

CONTRACTS = Table(
    "contracts",
    "contract_id bigint, character_id bigint, issuer_id bigint, issuer_corporation_id bigint, "
    "assignee_id bigint, acceptor_id bigint, start_location_id bigint, end_location_id bigint, "
    "type string, status string, title string, for_corporation boolean, availability string, "
    "date_issued timestamp_ntz, date_expired timestamp_ntz, date_accepted timestamp_ntz, "
    "date_completed timestamp_ntz, days_to_complete int, price double, reward double, "
    "collateral double, buyout double, volume double",
    key=("contract_id",),
    updates=("status", "acceptor_id", "date_accepted", "date_completed"),
)

ITEMS = Table(
    "contract_items",
    "record_id bigint, contract_id bigint, type_id bigint, type_name string, quantity int, "
    "raw_quantity int, is_included boolean, is_singleton boolean",
    key=("record_id",),
)

SYNCED_TABLES = (TRANSACTIONS, CONTRACTS, ITEMS)

ACCOUNTS = Table("accounts", "account_ord bigint, character_id bigint")
NAME_DIRECTORY = Table(
    "name_directory", "entry_id bigint, name string, category string"
)

_BASE_RESPONSE_SCHEMA = (
    "response_id bigint, cycle int, account_ord bigint, received_at timestamp_ntz, status int, "
    "reset_seconds int, body string"
)
TRANSACTION_PAGES = Table(
    "transaction_pages", f"{_BASE_RESPONSE_SCHEMA}, page_no int, from_id bigint"
)
CONTRACT_PAGES = Table(
    "contract_pages", f"{_BASE_RESPONSE_SCHEMA}, page_no int, total_pages int"
)
ITEM_RESPONSES = Table("item_responses", f"{_BASE_RESPONSE_SCHEMA}, contract_id bigint")
NAME_RESPONSES = Table("name_responses", f"{_BASE_RESPONSE_SCHEMA}, feed string")

SIGN_IN_RESPONSES = Table(
    "sign_in_responses",
    "response_id bigint, cycle int, account_ord bigint, received_at timestamp_ntz, status int, "
    "has_token boolean, expires_in int, error string",
)

CONTRACT_REVIEWS = Table(
    "contract_reviews",
    "review_id bigint, contract_id bigint, reviewed_at timestamp_ntz, verdict string",
)

# Contracts whose item requests were still pending at the start of a cycle.
ITEM_RETRIES = Table("item_retries", "cycle int, contract_id bigint")

RESPONSE_TABLES = {
    "transactions": TRANSACTION_PAGES,
    "contracts": CONTRACT_PAGES,
    "items": ITEM_RESPONSES,
    "names": NAME_RESPONSES,
}
