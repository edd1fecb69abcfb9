"""DuckDB SQL for the parsing expressions and input tables shared across jobs."""

from tillroll.schemas import LABEL_COLUMNS

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

LABEL_FIELDS = ", ".join(LABEL_COLUMNS)
ORDER_FIELDS = f"order_id, order_date, {LABEL_FIELDS}, sales, profit, quantity"
PERIOD_FIELDS = (
    "year(order_date)::INT AS order_year, month(order_date)::INT AS order_month"
)


def parse_number_sql(column: str) -> str:
    value = f"TRY_CAST(trim({column}, ' ') AS DOUBLE)"
    return f"IF(regexp_full_match({column}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def parse_date_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {column} >= '0001' THEN TRY_CAST({column} AS DATE) END"""


def comparison_key_sql(column: str) -> str:
    """Build a numeric field's comparison key: its parsed value, or its raw text if unparseable."""
    return f"coalesce('value ' || ({parse_number_sql(column)} + 0.0)::VARCHAR, 'text ' || {column})"


def to_decimal_sql(amount: str) -> str:
    return f"({amount})::VARCHAR::DECIMAL(38, 8)"


def round_half_even_sql(total: str, row_count: str = "1") -> str:
    """Divide a `to_decimal_sql` total by `row_count`, rounding half to even in integer cents."""
    numerator = (
        f"abs(trunc({total})::HUGEINT * 100000000 + ({total} % 1 * 100000000)::HUGEINT)"
    )
    denominator = f"({row_count} * 1000000)"
    cents = f"({numerator} // {denominator})"
    remainder = f"({numerator} % {denominator})"
    return f"sign({total}) * ({cents} + (2 * {remainder} + {cents} % 2 > {denominator})::INT) / 100"


def mode_sql(column: str, table: str) -> str:
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def typed_orders_sql(source: str) -> str:
    return f"""SELECT * REPLACE ({parse_date_sql("order_date")} AS order_date, {parse_number_sql("sales")} AS sales,
                                 {parse_number_sql("profit")} AS profit, {parse_number_sql("quantity")} AS quantity)
               FROM {source}"""


def number_duplicates_sql(source: str) -> str:
    """Add each raw row's number in its duplicate group (`copy_no`) and the group size (`copies`)."""
    return f"""SELECT *, row_number() OVER (equal ORDER BY sales, profit, quantity) AS copy_no,
                      count(*) OVER equal AS copies
               FROM {source}
               WINDOW equal AS (PARTITION BY order_id, order_date, {LABEL_FIELDS}, {comparison_key_sql("sales")},
                                             {comparison_key_sql("profit")}, {comparison_key_sql("quantity")})"""


def distinct_orders_sql(source: str) -> str:
    deduplicated = f"(SELECT {ORDER_FIELDS} FROM ({number_duplicates_sql(source)}) WHERE copy_no = 1)"
    return typed_orders_sql(deduplicated)


def filled(source: str, reference: str) -> str:
    """Impute nulls in the six imputable columns of typed rows using statistics of `reference`."""
    mode_fills = [
        f"coalesce({name}, {mode_sql(name, reference)}) AS {name}"
        for name in LABEL_COLUMNS
    ]
    return f"""SELECT * REPLACE ({", ".join(mode_fills)},
                   coalesce(profit, (SELECT median(profit) FROM {reference})) AS profit,
                   coalesce(quantity, (SELECT median(quantity) FROM {reference})) AS quantity)
               FROM {source}"""


def clean_sales_sql(source: str) -> str:
    return f"""WITH usable AS (SELECT * FROM ({distinct_orders_sql(source)})
                               WHERE order_date IS NOT NULL AND sales IS NOT NULL)
               SELECT *, {PERIOD_FIELDS} FROM ({filled("usable", "usable")})
               WHERE sales > 0 AND quantity > 0"""


LABELLED_ROWS = f"""
    SELECT order_id, order_date, {LABEL_FIELDS}, sales::DOUBLE AS sales, profit::DOUBLE AS profit,
           quantity::DOUBLE AS quantity, {PERIOD_FIELDS}
    FROM order_ledger WHERE order_date IS NOT NULL AND sales > 0"""

VALIDATED_REQUESTS = f"""
    SELECT DISTINCT request_id, requested_at, region, category,
           {parse_number_sql("r.quantity")} AS quantity, {parse_number_sql("r.profit")} AS profit,
           month(requested_at)::INT AS order_month,
           CASE WHEN region IS NULL OR category IS NULL OR r.quantity IS NULL OR r.profit IS NULL
                    THEN 'missing_field'
                WHEN {parse_number_sql("r.quantity")} IS NULL OR {parse_number_sql("r.profit")} IS NULL
                    THEN 'not_numeric'
                ELSE 'ok' END AS status
    FROM score_requests r"""
