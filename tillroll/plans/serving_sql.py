"""DuckDB reference queries for the prediction request jobs."""

from tillroll.plans.inputs_sql import VALIDATED_REQUESTS, LABELLED_ROWS

VALIDATE_REQUESTS = f"""
    SELECT request_id, status, quantity, profit,
           quantity IS NOT NULL AND (quantity < 1 OR quantity <> floor(quantity))
               AS quantity_warning
    FROM ({VALIDATED_REQUESTS})"""


def _drift_sql(feature: str, bin_expr: str, is_unseen_expr: str) -> str:
    return f"""(
        WITH known AS (SELECT {feature} AS x FROM labelled WHERE {feature} IS NOT NULL),
        cuts AS (
            SELECT k, min(x) AS cut
            FROM (SELECT x, count(*) OVER (ORDER BY x) AS reached, count(*) OVER () AS n,
                         unnest(range(1, 10)) AS k FROM known)
            WHERE reached * 10 >= k * n GROUP BY k),
        asked AS (SELECT request_month, {feature} AS x FROM valid),
        known_shares AS (
            SELECT bin, count(*) / (SELECT count(*) FROM known) AS share
            FROM (SELECT {bin_expr} AS bin FROM known v) GROUP BY bin),
        differences AS (
            SELECT request_month, abs(sum(share)) AS difference
            FROM (SELECT request_month, {bin_expr} AS bin,
                         1 / count(*) OVER (PARTITION BY request_month) AS share FROM asked v
                  UNION ALL
                  SELECT unnest((SELECT list(DISTINCT request_month) FROM asked)), bin, -share
                  FROM known_shares)
            GROUP BY request_month, bin)
        SELECT request_month, '{feature}' AS feature, count(*) AS request_count,
               (SELECT sum(difference) / 2 FROM differences d
                WHERE d.request_month = v.request_month AND EXISTS (FROM known)) AS distance,
               avg(({is_unseen_expr})::INT) FILTER (WHERE EXISTS (FROM known)) AS unseen_share
        FROM asked v GROUP BY request_month)"""


_CATEGORICAL_DRIFT_EXPRS = ("v.x", "v.x NOT IN (SELECT x FROM known)")
_NUMERIC_DRIFT_EXPRS = (
    "(SELECT count(*) FROM cuts WHERE cut < v.x)",
    "v.x < (SELECT min(x) FROM known) OR v.x > (SELECT max(x) FROM known)",
)

REQUEST_DRIFT = f"""
    WITH labelled AS ({LABELLED_ROWS}),
    valid AS (SELECT *, strftime(requested_at, '%Y-%m') AS request_month
              FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok')
    {_drift_sql("region", *_CATEGORICAL_DRIFT_EXPRS)} UNION ALL {_drift_sql("category", *_CATEGORICAL_DRIFT_EXPRS)}
    UNION ALL {_drift_sql("quantity", *_NUMERIC_DRIFT_EXPRS)} UNION ALL {_drift_sql("profit", *_NUMERIC_DRIFT_EXPRS)}"""
