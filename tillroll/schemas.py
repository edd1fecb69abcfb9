"""Column names and schemas for the retail tables."""

ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "profit",
    "quantity",
)
PERIOD_COLUMNS = ("order_year", "order_month")
SALES_COLUMNS = ORDER_COLUMNS + PERIOD_COLUMNS
LABEL_COLUMNS = ("region", "category", "sub_category", "product_name")
NUMBER_COLUMNS = ("sales", "profit", "quantity")
DETAIL_COLUMNS = ("order_id", "sub_category", "product_name")

# CSV header of an order export, and the header names of the two derived columns.
HEADER_LINE = "Order ID,Order Date,Region,Category,Sub-Category,Product Name,Sales,Profit,Quantity"
HEADER_COLUMNS = tuple(HEADER_LINE.split(","))
HEADER_PERIOD_COLUMNS = ("Order_Year", "Order_Month")
SNAKE_CASE_NAMES = dict(zip(HEADER_COLUMNS + HEADER_PERIOD_COLUMNS, SALES_COLUMNS))

# Maximum lengths of the reporting table's VARCHAR columns, in code points.
MAX_TEXT_LENGTHS = {
    "order_id": 20,
    "region": 50,
    "category": 100,
    "sub_category": 100,
    "product_name": 150,
}

_BASE_ORDER_SCHEMA = "order_id string, order_date date, " + ", ".join(
    f"{name} string" for name in LABEL_COLUMNS
)
_PERIOD_SCHEMA = "order_year int, order_month int"

ORDER_EXPORT_SCHEMA = ", ".join(f"`{name}` string" for name in HEADER_COLUMNS)
RAW_ORDERS_SCHEMA = ", ".join(f"{name} string" for name in ORDER_COLUMNS)
CLEAN_SALES_SCHEMA = f"{_BASE_ORDER_SCHEMA}, sales double, profit double, quantity double, {_PERIOD_SCHEMA}"
ORDER_LEDGER_SCHEMA = f"{_BASE_ORDER_SCHEMA}, sales decimal(10,2), profit decimal(10,2), quantity int, {_PERIOD_SCHEMA}"
ORDER_CSV_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
ORDER_FEED_SCHEMA = f"feed_id bigint, sent_at timestamp_ntz, {RAW_ORDERS_SCHEMA}"
LEDGER_CHANGES_SCHEMA = f"feed_id bigint, sent_at timestamp_ntz, {ORDER_LEDGER_SCHEMA}"
SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, "
    "region string, category string, quantity string, profit string"
)
