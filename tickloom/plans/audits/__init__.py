"""Audits of the feed, topic, trade archive and metric store."""
