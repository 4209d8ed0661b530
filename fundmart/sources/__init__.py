"""Reading the raw feeds and reading or writing clean feeds and star tables."""

from fundmart.sources.feeds import load_csv_feed, load_feed, load_feeds
from fundmart.sources.files import read_csv, read_tables, write_csv, write_tables

__all__ = ["load_csv_feed", "load_feed", "load_feeds", "read_csv", "read_tables", "write_csv", "write_tables"]
