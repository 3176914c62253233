"""DuckDB SQL fragments shared by the streaming `*_sql` modules."""

ON_TIME_IMPRESSIONS = """(
    FROM ad_impressions_stg WHERE impression_id IS NOT NULL
        AND impression_timestamp BETWEEN loaded_at - INTERVAL 1 HOUR AND loaded_at)"""

ON_TIME_EVENTS = """(
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM clicks_conversions_stg
    WHERE click_conversion_id IS NOT NULL
        AND event_timestamp BETWEEN loaded_at - INTERVAL 1 HOUR AND loaded_at)"""
