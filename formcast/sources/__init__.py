"""Feed scans, schemas and CSV export."""

from formcast.sources.feeds import (
    Feeds,
    scan_depth_charts,
    scan_injuries,
    scan_players,
    scan_weekly_stats,
    table_path,
)

__all__ = [
    "Feeds",
    "scan_depth_charts",
    "scan_injuries",
    "scan_players",
    "scan_weekly_stats",
    "table_path",
]
