"""Readers under declared schemas, landing of raw payloads, stores and alert outboxes."""
