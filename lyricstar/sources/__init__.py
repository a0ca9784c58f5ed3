"""Feed sources and sinks: feed tables, raw delimited lines, zip archives, canonical CSV."""
