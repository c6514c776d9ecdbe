"""DataFrame operators of the click lake; each works on batches and streams alike."""

from adlake.operators.bronze import bronze_project, decode_payload
from adlake.operators.gold import (
    campaign_window_clicks,
    campaign_window_revenue,
    click_windows,
    gold_metrics,
    tumbling_window,
    window_bounds,
)
from adlake.operators.ingest import distinct_requests, encode_clicks, stamp_ingest_time
from adlake.operators.silver import (
    bronze_to_silver,
    flatten_event,
    parse_click_json,
    rejected_clicks,
    to_silver,
    typed_log,
    valid_click_filter,
)
from adlake.operators.topk import latest_bronze, latest_gold, latest_silver, preview

__all__ = [
    "bronze_project",
    "bronze_to_silver",
    "campaign_window_clicks",
    "campaign_window_revenue",
    "click_windows",
    "decode_payload",
    "distinct_requests",
    "encode_clicks",
    "flatten_event",
    "gold_metrics",
    "latest_bronze",
    "latest_gold",
    "latest_silver",
    "parse_click_json",
    "preview",
    "rejected_clicks",
    "stamp_ingest_time",
    "to_silver",
    "tumbling_window",
    "typed_log",
    "valid_click_filter",
    "window_bounds",
]
