"""Jobs that build and maintain the mart: full loads, incremental loads and table maintenance."""
