"""Operators that turn a crawled text corpus into training data: filter, deduplicate, mix and shard."""
