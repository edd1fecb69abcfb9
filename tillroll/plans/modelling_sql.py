"""DuckDB reference queries for the feature engineering jobs."""

from tillroll.plans.inputs_sql import VALIDATED_REQUESTS, LABELLED_ROWS, mode_sql

SELECT_FEATURES = f"""
    SELECT region, category, quantity, profit, order_month, sales FROM ({LABELLED_ROWS})"""

_FILLED_REQUESTS_CTE = f"""
    WITH labelled AS ({LABELLED_ROWS}),
    filled AS (
        SELECT request_id, order_month,
               coalesce(r.region, {mode_sql("region", "labelled")}) AS region,
               coalesce(r.category, {mode_sql("category", "labelled")}) AS category,
               coalesce(r.quantity, (SELECT median(quantity) FROM labelled)) AS quantity,
               coalesce(r.profit, (SELECT median(profit) FROM labelled)) AS profit,
               list_count([r.region, r.category]) + list_count([r.quantity, r.profit]) AS given
        FROM ({VALIDATED_REQUESTS}) r)"""

FITTED_IMPUTER = f"""{_FILLED_REQUESTS_CTE}
    SELECT request_id, region, category, quantity, profit,
           (list_count([region, category]) + list_count([quantity, profit]) - given)::INT
               AS filled_fields
    FROM filled"""


def _levels_sql(column: str) -> str:
    return f"""(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), []) FROM labelled
                WHERE {column} IS NOT NULL) AS {column}_levels"""


_ENCODED_REQUESTS_CTE = f"""{_FILLED_REQUESTS_CTE},
    encoded AS (
        SELECT *, [(level = region)::DOUBLE FOR level IN region_levels] AS region_indicators,
               [(level = category)::DOUBLE FOR level IN category_levels] AS category_indicators
        FROM (SELECT *, {_levels_sql("region")}, {_levels_sql("category")} FROM filled))"""

ONE_HOT_ENCODE = f"""{_ENCODED_REQUESTS_CTE}
    SELECT request_id, region_indicators, category_indicators FROM encoded"""

ASSEMBLE_FEATURES = f"""{_ENCODED_REQUESTS_CTE}
    SELECT request_id, region_indicators || category_indicators
               || IF((SELECT count(quantity) FROM labelled) > 0, [quantity], [])
               || IF((SELECT count(profit) FROM labelled) > 0, [profit], [])
               || [order_month::DOUBLE] AS features
    FROM encoded"""
