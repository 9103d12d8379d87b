"""Declared schemas of every input table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, I, DB, B, BIN = (
    T.StringType(),
    T.LongType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.BinaryType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALE_OBSERVATIONS = struct(
    ("run_id", S), ("seq", L), ("observed_at", TS), ("record_date", D),
    ("house_id", S), ("title", S), ("region", S), ("biz_circle", S),
    ("community", S), ("community_id", S), ("layout", S), ("area", DB),
    ("price", DB), ("unit_price", DB), ("orientation", S), ("decoration", S),
    ("floor_info", S), ("building_type", S), ("build_year", I),
    ("address_raw", S), ("update_time", D),
)

RENT_OBSERVATIONS = struct(
    ("run_id", S), ("seq", L), ("observed_at", TS), ("record_date", D),
    ("house_id", S), ("community_id", S), ("title", S), ("region", S),
    ("biz_circle", S), ("community", S), ("layout", S), ("area", DB),
    ("rent_price", DB), ("rent_type", S), ("orientation", S),
    ("decoration", S), ("floor_info", S),
)

CRAWL_MARKERS = struct(
    ("run_id", S), ("kind", S), ("region", S), ("ok", B), ("reason", S),
    ("listings", L), ("emitted_at", TS),
)

LISTING_PAGES = struct(
    ("page_id", L), ("run_id", S), ("kind", S), ("region", S),
    ("community_id", S), ("house_id", S), ("page_num", I), ("final_url", S),
    ("html", S), ("observed_at", TS), ("elapsed_ms", DB),
)

ROUTE_RESPONSES = struct(
    ("request_key", S), ("kind", S), ("dest_name", S), ("body", S),
    ("fetched_at", TS),
)

SCORE_RESPONSES = struct(("house_id", S), ("score_date", D), ("raw_output", S))

WATCHLIST_CHANGES = struct(
    ("change_id", L), ("changed_at", TS), ("op", S), ("community", S),
    ("community_id", S), ("region", S), ("biz_circle", S), ("is_active", B),
    ("criteria_json", S), ("notes", S),
)

PHOTO_FILES = struct(
    ("path", S), ("modification_time", TS), ("length", L), ("content", BIN),
)

ANALYSES = struct(
    ("report_id", S), ("report_date", D), ("mode", S), ("text", S),
)

KB_NOTES = struct(("path", S), ("text", S))

INPUTS: dict[str, T.StructType] = {
    "sale_observations": SALE_OBSERVATIONS,
    "rent_observations": RENT_OBSERVATIONS,
    "crawl_markers": CRAWL_MARKERS,
    "listing_pages": LISTING_PAGES,
    "route_responses": ROUTE_RESPONSES,
    "score_responses": SCORE_RESPONSES,
    "watchlist_changes": WATCHLIST_CHANGES,
    "photo_files": PHOTO_FILES,
    "analyses": ANALYSES,
    "kb_notes": KB_NOTES,
}
