"""Analytics on current order lines. Functions take DataFrames, so they work on stored tables or raw history."""
