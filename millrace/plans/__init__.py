"""Query plan utilities: size estimation, range partitioning and plan inspection."""
