"""Landing bucket monitoring: event-driven ingestion and object listing checks."""
