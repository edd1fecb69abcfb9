"""Streaming queries that serve predictions and monitor the served model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.bundle import SalesModel
from tillroll.models.metrics import compute_error_profile
from tillroll.models.scoring import ANSWERS, answer_requests, serve
from tillroll.operators.imputation import FillValues
from tillroll.operators.requests import STATUSES, check_requests
from tillroll.streaming.orders import judge_messages
from tillroll.streaming.runner import StreamFolder, deduplicate_by_key

REQUEST_HEALTH_SCHEMA = """request_day date, request_hour int, request_count bigint, retry_count bigint,
                    ok_count bigint, missing_field_count bigint, not_numeric_count bigint"""
DAILY_ERRORS_SCHEMA = """sent_day date, message_count bigint, mean_sales double,
                  mean_prediction double, rmse double, mae double"""


def stream_predictions(
    requests: DataFrame, model: SalesModel, folder: StreamFolder
) -> DataFrame:
    """Append one response per distinct request to the `answers` table and return that table."""
    responses = answer_requests(
        model, check_requests(deduplicate_by_key(requests, "request_id"))
    )
    folder.append(responses, lambda batch: {"answers": batch})
    return folder.read("answers", ANSWERS)


def live_request_health(requests: DataFrame, folder: StreamFolder) -> DataFrame:
    """Maintain hourly request, retry and status counts in `request_health` and return it."""
    # The union has a null-status row per delivery, plus a row with a status per distinct request.
    deliveries = requests.selectExpr("requested_at", "string(NULL) AS status")
    distinct_requests = check_requests(
        deduplicate_by_key(requests, "request_id")
    ).select("requested_at", "status")
    hourly_counts = (
        deliveries.union(distinct_requests)
        .groupBy(
            F.expr("date(requested_at) AS request_day"),
            F.expr("hour(requested_at) AS request_hour"),
        )
        .agg(
            F.expr("count(status) AS request_count"),
            F.expr("count_if(status IS NULL) - count(status) AS retry_count"),
            *[
                F.expr(f"count_if(status = '{status}') AS {status}_count")
                for status in STATUSES
            ],
        )
    )
    folder.publish(hourly_counts, "request_health")
    return folder.read("request_health", REQUEST_HEALTH_SCHEMA)


def live_model_error(
    feed: DataFrame, fill_values: FillValues, model: SalesModel, folder: StreamFolder
) -> DataFrame:
    """Maintain daily model error metrics on clean messages in `daily_errors` and return it."""
    scored_df = serve(model, judge_messages(feed, fill_values).filter("reason IS NULL"))
    daily_errors = compute_error_profile(
        scored_df, [F.expr("date(sent_at) AS sent_day")], "message_count"
    )
    folder.publish(daily_errors, "daily_errors")
    return folder.read("daily_errors", DAILY_ERRORS_SCHEMA)
