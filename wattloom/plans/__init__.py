"""Jobs for data collection, loading, syncing and table maintenance."""
