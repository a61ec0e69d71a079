"""The flat event log and procedure log built from raw feeds.

Both are one projection over the raw rows (no shuffle): nested leaves are
lifted to named columns, the collector's timestamp text is parsed once, and
calendar keys are derived from it. One row comes out per raw row, repeats
and broken lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.nested import nested_field
from clickflow.functions.time import (
    day_key,
    local_time,
    monday_week_label,
    monday_week_start,
    month_key,
    parse_instant,
    sunday_week_label,
    sunday_week_start,
)
from clickflow.operators.flatten import flatten_fields, tag_batch
from clickflow.schemas import BATCH_COLUMN

# Event-log columns in output order. Slot 0 of the action array is the
# hospital id while slot 0 of the button array is its number; both names
# are kept as downstream tables know them.
CLICK_LOG_COLUMNS = [
    "anonymousId",
    "context_useragent",
    "context_ip",
    "context_locale",
    "context_page_url",
    "messageId",
    "properties_path",
    "properties_page",
    "properties_button_name",
    "properties_action_name",
    "properties_action_hospital_id",
    "properties_action_hospital_name",
    "properties_button_hospital_num",
    "properties_button_hospital_name",
    "properties_properties_hospitalid",
    "properties_properties_pagename",
    "properties_properties_routename",
    "properties_properties_to",
    "properties",
    "event",
    "timestamp",
    "yw",
    "ywd",
    "ym",
    "ymd",
    "type",
    "userId",
]


#: The raw columns that the event log is made from.
CLICK_LOG_SOURCE = ["anonymousId", "context", "messageId", "properties", "event", "timestamp", "type", "userId", BATCH_COLUMN]


def click_event_log(
    raw: DataFrame,
    keep_context: bool = False,
    batch: str | None = None,
) -> DataFrame:
    """Flatten raw click events into the 28-column event log.

    ``timestamp`` is the parsed instant as Korean wall time; ``ywd`` is
    the Sunday starting its local week (a date) and ``yw`` that week's label;
    ``ym`` and ``ymd`` are the UTC month and day of the instant. Text that
    does not parse leaves all five null.

    Two variants: by default the folder column ``partition_0`` ends the row
    (taken from ``batch``, the raw column, or the source file's folder);
    with ``keep_context`` the whole ``context`` struct follows its leaves
    and there is no folder column.
    """
    instant = parse_instant("timestamp")
    local = local_time(instant)
    mapping: dict = {
        "anonymousId": "anonymousId",
        "context_useragent": "context.userAgent",
        "context_ip": "context.ip",
        "context_locale": "context.locale",
        "context_page_url": "context.page.url",
    }
    if keep_context:
        mapping["context"] = "context"
    mapping.update(
        {
            "messageId": "messageId",
            "properties_path": "properties.path",
            "properties_page": "properties.page",
            "properties_button_name": "properties.button.name",
            "properties_action_name": "properties.action.name",
            "properties_action_hospital_id": F.get(F.col("properties.action.hospital"), 0),
            "properties_action_hospital_name": F.get(F.col("properties.action.hospital"), 1),
            "properties_button_hospital_num": F.get(F.col("properties.button.hospital"), 0),
            "properties_button_hospital_name": F.get(F.col("properties.button.hospital"), 1),
            "properties_properties_hospitalid": "properties.properties.hospitalId",
            "properties_properties_pagename": "properties.properties.pageName",
            "properties_properties_routename": "properties.properties.routeName",
            "properties_properties_to": "properties.properties.to",
            "properties": "properties",
            "event": "event",
            "timestamp": local,
            "yw": sunday_week_label(local),
            "ywd": sunday_week_start(local),
            "ym": month_key(instant),
            "ymd": day_key(instant),
            "type": "type",
            "userId": "userId",
        }
    )
    if not keep_context:
        raw = tag_batch(raw, batch)
        mapping[BATCH_COLUMN] = BATCH_COLUMN
    return flatten_fields(raw, mapping)


def procedure_log(raw: DataFrame, batch: str | None = None) -> DataFrame:
    """Flatten raw procedure events (pages, searches, promotions) into the
    30-column procedure log.

    Weeks here start on Monday: ``ywd`` is Monday 00:00 of the local week as
    wall time and ``yw`` the calendar year and ISO week of the local date.
    ``integrations_session_id`` is read through a field name with a space.
    """
    raw = tag_batch(raw, batch)
    instant = parse_instant("timestamp")
    local = local_time(instant)
    mapping = {
        "context_page_path": "context.page.path",
        "context_page_referrer": "context.page.referrer",
        "context_page_search": "context.page.search",
        "context_page_search_keyword": "context.page.search.keyword",
        "context_page_search_board": "context.page.search.boardId",
        "context_page_search_type": "context.page.search.type",
        "context_page_title": "context.page.title",
        "context_page_url": "context.page.url",
        "context_useragent": "context.userAgent",
        "context_ip": "context.ip",
        "messageId": "messageId",
        "timestamp": local,
        "yw": monday_week_label(local),
        "ywd": monday_week_start(local),
        "ym": month_key(instant),
        "ymd": day_key(instant),
        "properties_url": "properties.url",
        "properties_creative": "properties.creative",
        "properties_name": "properties.name",
        "properties_position": "properties.position",
        "properties_promotion_id": "properties.promotion_id",
        "integrations_session_id": nested_field("integrations", "Actions Amplitude", "session_id"),
        "type": "type",
        "userId": "userId",
        "version": "version",
        "traits_customerid": "traits.customerId",
        "category": "category",
        "name": "name",
        "event": "event",
        BATCH_COLUMN: BATCH_COLUMN,
    }
    return flatten_fields(raw, mapping)
