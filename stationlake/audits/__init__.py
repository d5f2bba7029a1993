"""Data quality audits of the lake: feed contents, load coverage and data loss in incremental refreshes."""
