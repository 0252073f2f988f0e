"""Tick sources: Kafka, stored tables and directories of JSON Lines files."""
