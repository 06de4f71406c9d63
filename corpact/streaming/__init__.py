"""Structured Streaming variants of the bar, audit and refresh jobs."""
